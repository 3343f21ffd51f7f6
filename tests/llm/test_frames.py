from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from macadam.llm.frames import split_into_blocks, aggregate_for_skew_join
from macadam.llm.steps import (
    self_contained,
    stored,
    stored_by_spark,
    materialize_arrow_map,
)
from macadam.runtime import settings
from macadam.sources.storage import Location
from tests.support import assert_rows_equal, get_final_physical_plan


def test_aqe_splits_skewed_key_when_joining_aggregates(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined = df.join(
            aggregate_for_skew_join(df, "key", count("*").alias("n")), "key"
        )
        assert "skew=true" in get_final_physical_plan(joined)
    assert_rows_equal(
        joined.select("key", "n").distinct(), df.groupBy("key").count().collect()
    )


@pytest.mark.parametrize("keep", [stored, stored_by_spark])
def test_small_step_writes_one_file_regardless_of_partition_count(spark, keep):
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        numbers = keep(spark.range(1000).repartition(100), "numbers")
    assert len(numbers.inputFiles()) == 1
    assert_rows_equal(numbers, zip(range(1000)))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_step_cleans_up_only_its_own_intermediate_tables(
    spark, monkeypatch, is_mounted
):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    @self_contained
    def double_ids(df):
        intermediates.append(
            materialize_arrow_map(df, lambda batches: batches, "id bigint", "inner")
        )
        return intermediates[0].select((col("id") * 2).alias("id"))

    if not is_mounted:
        monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    input_df = stored(spark.range(3), "given")
    intermediates = []
    assert_rows_equal(double_ids(input_df), [(0,), (2,), (4,)])
    assert exists_on_disk(input_df) and not exists_on_disk(intermediates[0])


def test_blocks_have_bounded_size_and_contain_each_row_once(spark):
    blocks = [
        block.collect() for block in split_into_blocks(spark.range(40), col("id"), 200)
    ]
    assert max(sum(row.id for row in block) for block in blocks) < 200 + 39
    assert_rows_equal(sum(blocks, []), zip(range(40)))
