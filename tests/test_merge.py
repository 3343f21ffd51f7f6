"""Tests for upserts whose keys are spread across the target table."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sha2

from macadam.operators.joins import key_range_filter
from macadam.plans import merge
from macadam.sources import versioned
from macadam.sources.versioned import VersionedTable
from macadam.spec import parse_schema
from tests.support import assert_rows_equal, count_shuffle_write_records

SCHEMA = parse_schema("k bigint, part int, version int, text string")


def test_upsert_does_not_shuffle_unchanged_rows_in_large_files(spark, tmp_path):
    def create_versioned_df(keys_df, version):
        text = sha2(col("k").cast("string"), 512)
        columns = {"part": lit(1), "version": lit(version), "text": text}
        return keys_df.toDF("k").withColumns(columns)

    table = VersionedTable(spark, str(tmp_path), SCHEMA, "part", cluster_by=["k"])
    table.publish(
        table.stage(
            create_versioned_df(spark.range(0, 60_000, 1, 3), 1), arranged=True
        ),
        [],
    )
    changes_df = create_versioned_df(spark.range(0, 61_000, 100), 2)

    assert (
        count_shuffle_write_records(
            spark, lambda: merge.upsert(table, changes_df, ["k"], ["version"])
        )
        < 6000
    )
    expected = dict.fromkeys(range(60_000), 1) | dict.fromkeys(range(0, 61_000, 100), 2)
    assert_rows_equal(table.read().select("k", "version"), expected.items())
    file_contents = [
        pq.ParquetFile(tmp_path / "data" / file).read().to_pydict()
        for file in table.files()
    ]
    assert sorted(data["k"] for data in file_contents if 1 in data["version"]) == [
        [k for k in range(start, start + 20_000) if k % 100]
        for start in (0, 20_000, 40_000)
    ]


@pytest.mark.parametrize("key_hashes", [2, 2**27])
def test_upsert_is_exact_above_broadcast_limit(
    spark, tmp_path, monkeypatch, key_hashes
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 3)
    monkeypatch.setattr(merge, "STANDALONE_FILE_BYTES", 0)
    monkeypatch.setattr(merge, "BROADCAST_LIMIT_BYTES", 1)
    monkeypatch.setattr(merge, "_KEY_HASHES", key_hashes)
    unchanged_rows = [
        (None, 1, 1, "keyless"),
        (2, 1, 5, "newer"),
        (3, None, 1, "apart"),
        (4, 2, 2, "equal"),
    ]
    outdated_rows = [
        (1, 1, None, "twice"),
        (1, 1, None, "twice"),
        (1, None, 1, "elsewhere"),
    ]
    table = VersionedTable(
        spark, str(tmp_path / "a b+c"), SCHEMA, "part", cluster_by=["k"]
    )
    table.replace(spark.createDataFrame(unchanged_rows + outdated_rows, SCHEMA))
    unchanged_files = table.files([2])

    applied_changes = [(1, 3, 2, "moved"), (5, 1, 2, "new")]
    ignored_changes = [(2, 1, 2, "older"), (4, 2, 2, "again")]
    changes_df = spark.createDataFrame(
        applied_changes + ignored_changes, "k int, part int, version int, text string"
    )
    merge.upsert(table, changes_df, ["k"], ["version"])
    assert_rows_equal(table.read(), unchanged_rows + applied_changes)
    assert table.files([2]) == unchanged_files


def test_key_range_filter_splits_only_at_large_gaps(spark):
    def count_matching_rows(keys):
        predicate = key_range_filter(
            spark.createDataFrame([(key,) for key in keys], "id bigint"), "id"
        )
        return spark.range(1_000_000).filter(predicate).count()

    assert (
        count_matching_rows([*range(0, 100_001, 100), *range(800_000, 900_001, 100)])
        == 200_002
    )
    assert count_matching_rows(range(0, 640_000, 10_000)) == 64
