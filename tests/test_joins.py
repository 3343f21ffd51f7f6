import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from macadam.operators.joins import (
    SALTS_PER_PARTITION,
    HotKeys,
    join_on,
    lookup_join,
    skew_join,
)
from macadam.runtime import settings, get_shuffle_partitions
from tests.support import assert_rows_equal, get_final_physical_plan

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    """Disable auto-broadcast and partition coalescing so small tables behave like large ones."""
    large_table_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_config):
        yield


@pytest.fixture
def rows(spark):
    """Return rows with skewed join keys: one third 0, one third null, and the rest uniform."""
    bucket = col("id") % 3
    join_key = when(bucket == 0, 0).when(bucket == 1, col("id") % 2000)
    return spark.range(N_ROWS, numPartitions=16).select(join_key.alias("k"), "id")


@pytest.fixture
def details(spark):
    ids_df = spark.range(-1, 1000)
    return ids_df.select(
        nullif("id", lit(-1)).alias("k"), (col("id") * 2).alias("detail")
    )


def get_largest_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] / N_ROWS
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(rows, details, how, match_nulls):
    join_condition = (
        rows.k.eqNullSafe(details.k) if match_nulls else rows.k == details.k
    )
    expected_df = rows.join(details, join_condition, how).drop(details.k)
    joined_df = skew_join(rows, details, ["k"], how, match_nulls)
    assert joined_df.columns == expected_df.columns
    assert_rows_equal(joined_df, expected_df.collect())


def test_skew_join_distributes_hot_keys_across_partitions(rows, details):
    assert get_largest_partition_fraction(join_on(rows, details, ["k"], "left")) > 1 / 3
    assert (
        get_largest_partition_fraction(skew_join(rows, details, ["k"], "left")) < 1 / 4
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(rows, details):
    assert (
        get_largest_partition_fraction(
            skew_join(rows.select("k"), details, ["k"], "left")
        )
        < 0.3
    )


def test_salt_count_is_bounded_by_shuffle_partitions(spark, rows):
    salt_counts = dict(HotKeys.find(rows, ["k"], fraction=1.0).slices.collect())
    assert set(salt_counts) == {0, None}
    assert sum(salt_counts.values()) < SALTS_PER_PARTITION * get_shuffle_partitions(
        spark
    )
    assert HotKeys.find(rows, ["id"], fraction=1.0).slices is None


def test_lookup_join_broadcasts_only_within_size_limit(rows, details):
    broadcast_join_df = lookup_join(rows, details, ["k"])
    shuffle_join_df = lookup_join(rows, details, ["k"], limit_bytes=1000)
    assert "SortMergeJoin" not in get_final_physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in get_final_physical_plan(shuffle_join_df)
    assert_rows_equal(shuffle_join_df, broadcast_join_df.collect())
