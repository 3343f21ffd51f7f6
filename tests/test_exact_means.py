import random
from fractions import Fraction

import pytest

from macadam.operators.aggregates import exact_mean_by
from macadam.realestate.analyses import commune_ranking
from tests.support import assert_rows_equal


def test_exact_mean_rounds_to_nearest_double(spark):
    rng = random.Random(0)
    groups = {n: [10 ** rng.uniform(-9, n) for _ in range(50)] for n in range(-8, 40)}
    groups |= {
        100: [1.7e308] * 3,
        101: [1e300, 1e-9],
        102: [256.0, 255.99999999999997] * 2,
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    means = exact_mean_by(
        spark.createDataFrame(rows, "g int, v double"), ["g"], "v"
    ).collect()
    expected = {
        g: float(sum(map(Fraction, values)) / len(values))
        for g, values in groups.items()
    }
    assert {row.g: row.mean for row in means} == expected


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_commune_ranking_ties_only_on_exactly_equal_means(spark, partitions):
    prices_by_commune = {
        "a": [1e12 + 2],
        "b": [1e12 + 1],
        "c": [1e12],
        "d": [0.1, 0.2, 0.3],
    }
    prices_by_commune |= {"e": [0.3, 0.2, 0.1] * 7, "f": [0.1], "g": [0.1] * 3}
    rows = [
        ("01", commune, price)
        for commune, prices in prices_by_commune.items()
        for price in prices
    ]
    schema = "code_departement string, nom_commune string, price_m2 double"
    ranking_df = commune_ranking(
        spark.createDataFrame(rows, schema).repartition(partitions)
    )
    assert_rows_equal(
        ranking_df.select("nom_commune", "rank"), zip("abcdefg", [1, 2, 3, 4, 4, 5, 5])
    )
