import pytest
from pyspark.sql.functions import col, sqrt

from macadam.accidents.tables import CARACT, LIEUX, USAGERS
from macadam.operators import cleaning, profiling
from macadam.spec import Bounds
from tests.support import assert_rows_equal, get_final_physical_plan, create_dataframe


def test_drops_exact_duplicates_and_null_keys_but_keeps_distinct_rows_per_key(spark):
    rows = [{"num_acc": 1}] * 3 + [{"num_acc": 1, "vma": 50}] + [{"vma": 80}] * 2
    raw_df = create_dataframe(spark, LIEUX.schema, rows)
    assert_rows_equal(
        cleaning.clean_rows(raw_df, LIEUX).select("num_acc", "vma"),
        [(1, None), (1, 50)],
    )
    assert profiling.cleaning_audit(raw_df, "num_acc").first().asDict() == {
        "n_rows": 6,
        "n_duplicates": 3,
        "n_keyless": 1,
        "n_removed": 4,
        "n_clean": 2,
    }


def test_does_not_deduplicate_after_nulling_out_of_bounds_values(spark):
    raw_df = create_dataframe(
        spark, LIEUX.schema, [{"num_acc": 1, "vma": vma} for vma in (900, 901, 300, 0)]
    )
    assert_rows_equal(
        cleaning.to_silver(raw_df, LIEUX).select("vma"),
        [(None,), (None,), (300,), (0,)],
    )


def test_coordinate_bounds_apply_independently(spark):
    points = [("51,11", "2,5"), ("51,1", "168,01")]
    raw_df = create_dataframe(
        spark, CARACT.schema, [{"num_acc": 1, "lat": y, "long": x} for y, x in points]
    )
    silver_df = cleaning.to_silver(raw_df, CARACT)
    assert silver_df.schema == CARACT.silver_schema
    assert_rows_equal(silver_df.select("lat", "long"), [(None, 2.5), (51.1, None)])


def test_with_bounds_overrides_default_bounds(spark):
    updated_spec = USAGERS.with_bounds(
        {"an_nais": Bounds(1900, 2025), "vma": Bounds(0, 1)}
    )
    raw_df = create_dataframe(spark, USAGERS.schema, [{"num_acc": 1, "an_nais": 2025}])
    assert cleaning.to_silver(raw_df, USAGERS).first().an_nais is None
    assert cleaning.to_silver(raw_df, updated_spec).first().an_nais == 2025


def test_rule_evaluating_to_null_fails_validation(spark):
    df = spark.createDataFrame([(1, 1), (None, -1), (1, -1), (1, None)], "a int, b int")
    rules = {"bad_a": col("a") > 0, "bad_b": col("b") > 0}
    assert_rows_equal(cleaning.drop_invalid_rows(df, rules), [(1, 1)])
    failed_rules_df = df.select(cleaning.first_failed_rule(rules))
    assert_rows_equal(failed_rules_df, [(None,), ("bad_a",), ("bad_b",), ("bad_b",)])


def test_only_nulls_are_treated_as_missing(spark):
    df = spark.createDataFrame(
        [(None, "a"), (-1, None), (2, "")], "code int, text string"
    )
    filled_df = cleaning.handle_missing(df, ["code"], {"text": "?"})
    assert_rows_equal(filled_df, [(-1, "?", 1), (2, "", 0)])


def test_pushdown_barrier_prevents_filter_from_recomputing_column(spark):
    df = spark.range(5).select(sqrt("id").alias("root"), "id")
    filtered_df = cleaning.add_pushdown_barrier(df, "root").filter(
        col("root").between(1, 1.5)
    )
    assert_rows_equal(filtered_df, [(1.0, 1), (2**0.5, 2)])
    assert get_final_physical_plan(filtered_df).count("SQRT") == 1


def test_nan_and_sentinels_are_not_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.0,)], "x double")
    assert_rows_equal(profiling.null_profile(df), [("x", 3, 1)])


def test_numeric_summary_uses_sample_stddev(spark):
    df = spark.createDataFrame([(3, 7), (5, None), (None, None)], "x int, y int")
    x_stats, y_stats = profiling.numeric_summary(df, ["x", "y"]).collect()
    assert tuple(x_stats) == ("x", 2, 4.0, pytest.approx(2**0.5), 3.0, 5.0)
    assert tuple(y_stats) == ("y", 1, 7.0, None, 7.0, 7.0)


def test_group_cardinality_includes_null_group(spark):
    df = spark.createDataFrame([("01",), ("01",), ("1",), (None,)], "dep string")
    assert_rows_equal(profiling.group_cardinality(df, ["dep"]), [(4, 3)])


def test_key_conflicts_lists_differing_columns(spark):
    keyed_rows = [
        (1, "a", None, 5),
        (1, "A", None, None),
        (2, "b", 1, 1),
        (2, "b", 1, 1),
    ]
    null_key_rows = [(None, "x", 1, 1), (None, "y", 2, 2)]
    df = spark.createDataFrame(
        keyed_rows + null_key_rows, "k int, text string, same int, sparse int"
    )
    assert_rows_equal(profiling.key_conflicts(df, ["k"]), [(1, 2, "text,sparse")])
