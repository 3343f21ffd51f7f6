import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from macadam.operators import aggregates, quantiles, ranking, timeseries
from macadam.operators.clusters import find_connected_areas
from tests.support import assert_rows_equal


def test_rate_by_includes_null_outcomes_in_denominator(spark):
    people_df = spark.createDataFrame(
        [(None, 2), (None, 1), (None, None)], "atm int, grav int"
    )
    assert_rows_equal(
        aggregates.rate_by(people_df, ["atm"], col("grav") == 2), [(None, 3, 33.33)]
    )


def test_first_per_key_sorts_nulls_last_and_strings_by_code_point(spark):
    rows = [(1, None, "A"), (1, 5, None), (1, 5, "a"), (1, 5, "Z"), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    assert_rows_equal(
        aggregates.first_per_key(df, ["k"], ["a", "b"]), [(1, 5, "Z"), (2, None, None)]
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [("old", 1, 1, 9), ("tied", 1, 2, 1), (None, 1, 2, 2)]
    df = spark.createDataFrame(rows, "value string, k int, day int, serial int")
    assert_rows_equal(
        aggregates.latest_per_key(df, ["k"], ["day", "serial"]), [(None, 1, 2, 2)]
    )


def test_ranking_uses_dense_rank_for_ties(spark):
    df = spark.createDataFrame(
        [("x", 5), ("x", 5), ("x", 3), ("y", 1)], "g string, n int"
    )
    assert_rows_equal(
        ranking.with_rank(df, "n").select("n", "rank"), [(5, 1), (5, 1), (3, 2), (1, 3)]
    )
    assert_rows_equal(
        ranking.top_ranked(df, "n", ["g"], 1), [("x", 5, 1), ("x", 5, 1), ("y", 1, 1)]
    )


def test_window_functions_account_for_missing_periods(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "day int, n int")
    day = col("day")
    result_df = df.select(
        day,
        timeseries.running_total("n", day),
        timeseries.rolling_total("n", day, 3),
        timeseries.lagged_value("n", day, 1),
    )
    assert_rows_equal(
        result_df, [(1, 10, 10, None), (2, 30, 30, 10), (4, 70, 60, None)]
    )


@pytest.mark.parametrize("values_per_task", [100_000, 2], ids=["one_pass", "narrowed"])
def test_exact_quantiles_match_numpy(spark, values_per_task):
    rng = random.Random(0)
    samples = {
        "single": [7.0],
        "pair": [1.0, 1e12],
        "equal": [0.1] * 50,
        "signed": [rng.gauss(0, 1000) for _ in range(501)],
        "crowded": [5 + rng.random() * 1e-9 for _ in range(800)] + [5.001],
        "tiny": [rng.random() * 1e-200 for _ in range(40)],
        None: [float(rng.randrange(4)) for _ in range(100)],
    }
    rows = [(group, value) for group, values in samples.items() for value in values]
    rows += [("pair", None), ("no_values", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    result = quantiles.exact_quantiles(
        df, ["g"], "v", probabilities, values_per_task
    ).collect()
    assert {row.g: list(row[1:]) for row in result} == {
        group: pytest.approx(
            list(np.quantile(values, [*probabilities.values()])), rel=1e-14, abs=0
        )
        for group, values in samples.items()
    }


def test_values_on_tukey_fences_are_not_outliers(spark):
    quartiles_df = spark.createDataFrame(
        [(None, 2.0, 4.0)], "g int, q1 double, q3 double"
    )
    df = spark.createDataFrame(
        [(None, v) for v in (-1.5, -1.0, 7.0, 7.5)], "g int, v double"
    )
    outliers_df = quantiles.find_outliers(
        df, quantiles.tukey_fences(quartiles_df), ["g"], "v"
    )
    assert_rows_equal(outliers_df.select("v", "side"), [(-1.5, "low"), (7.5, "high")])


def flood_fill(weights):
    """Compute the expected rows of find_connected_areas with a sequential flood fill."""
    areas, unvisited = defaultdict(list), set(weights)
    for start_cell in sorted(weights):
        stack = [start_cell]
        while stack:
            y, x = cell = stack.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                areas[start_cell].append(cell)
                stack += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return [
        (*cell, weights[cell], *start_cell, len(cells), sum(map(weights.get, cells)))
        for start_cell, cells in areas.items()
        for cell in cells
    ]


GRID_RANGE = range(-20, 21)
GRID = [(y, x) for y in GRID_RANGE for x in GRID_RANGE]
SHAPES = {
    "scatter": random.Random(0).sample(GRID, 620),
    "serpent": [
        (y, x) for y, x in GRID if y % 2 == 0 or x == (20 if y % 4 == 1 else -20)
    ],
    "opposite_edges": [(y, x) for y in GRID_RANGE for x in (-20, 20)],
    "diagonal": [(y, -y) for y in GRID_RANGE],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_connected_areas_match_flood_fill_across_tiles(spark, shape):
    weights = {cell: 1 + abs(cell[0]) for cell in SHAPES[shape]}
    cells_df = spark.createDataFrame(
        [(*c, w) for c, w in weights.items()], "y int, x int, w bigint"
    )
    areas_df = find_connected_areas(cells_df, "y", "x", "w", reach=20, tile=4, growth=3)
    assert_rows_equal(areas_df, flood_fill(weights))
