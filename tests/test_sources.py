from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from macadam.runtime import settings
from macadam.sources import versioned
from macadam.sources.delimited import CsvFormat, read_csv, write_csv
from macadam.sources.scratch import materialize, create_scratch_dir
from macadam.sources.versioned import VersionedTable
from macadam.spec import parse_schema
from tests.awkward_tables import TEXTS
from tests.support import assert_rows_equal, get_parquet_file_mtimes, write_lines

SCHEMA = parse_schema("dep string, n int")
SEMICOLON_CSV_FORMAT = CsvFormat(separator=";")


def test_malformed_csv_fields_become_null_without_dropping_rows(spark, tmp_path):
    # The malformed fields are synthetic test data.
    lines = [b"DEP;N", b"a;-1", b"b; -1", b"c;#ERR", b"d;", b"e", b"f;2;extra", b'"";3']
    write_lines(tmp_path / "rows.csv", lines)
    expected = [
        ("a", -1),
        ("b", None),
        ("c", None),
        ("d", None),
        ("e", None),
        ("f", 2),
        (None, 3),
    ]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), SCHEMA, SEMICOLON_CSV_FORMAT), expected
    )


@pytest.mark.parametrize("header", [b"n;dep", b"dep;count", b"dep", b"dep;n;extra"])
def test_read_csv_fails_on_header_mismatch(spark, tmp_path, header):
    write_lines(tmp_path / "rows.csv", [header, b"1;1"])
    with pytest.raises(Py4JJavaError, match="CSV header"):
        read_csv(spark, str(tmp_path), SCHEMA, SEMICOLON_CSV_FORMAT).collect()


def test_plain_and_gzip_files_in_latin1_read_as_one_table(spark, tmp_path):
    write_lines(tmp_path / "a.csv", [b"dep;n\r", "Isère;1\r".encode("latin-1")])
    write_lines(tmp_path / "b.csv.gz", [b"dep;n", "Rhône;2".encode("latin-1")])
    df = read_csv(spark, str(tmp_path), SCHEMA, CsvFormat(";", "ISO-8859-1"))
    assert_rows_equal(df, [("Isère", 1), ("Rhône", 2)])


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, multiline):
    special_chars = '# ;"\\\t\0' + ("\r\n" if multiline else "")
    texts = [
        *TEXTS,
        *special_chars,
        *map("".join, product(special_chars, repeat=4)),
        "x" * 20_000,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    schema = parse_schema("text string, moment timestamp_ntz, amount double")
    csv_format = CsvFormat(";", multiline=multiline)
    df = spark.createDataFrame([(text, timestamp, 0.1 + 0.2) for text in texts], schema)
    write_csv(df, str(tmp_path / "rows"), csv_format)
    expected = [(text or None, timestamp, 0.1 + 0.2) for text in texts]
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "rows"), schema, csv_format), expected
    )


def create_stored_table(spark, table_dir, data):
    table = VersionedTable(spark, str(table_dir), SCHEMA, "dep")
    table.replace(
        spark.createDataFrame(data, SCHEMA) if isinstance(data, list) else data
    )
    return table


@pytest.mark.parametrize(
    "departments", [["01", "75"], ["2A", "2a", None, "a/b=%+*}", " "]]
)
def test_partition_values_and_file_paths_round_trip(spark, tmp_path, departments):
    rows = [(dep, 1) for dep in departments]
    table = create_stored_table(spark, tmp_path, rows)
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read(departments), rows)
    assert_rows_equal(
        table.read_files(table.files(), "file").select("file"), zip(table.files())
    )


def test_full_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        first_table, second_table = (
            create_stored_table(spark, tmp_path, [(dep, 1)]) for dep in ("01", "02")
        )
    assert_rows_equal(first_table.read().union(second_table.read()), [("02", 1)] * 2)


@pytest.mark.parametrize("name", ["thesis.txt", "dep=01/part-0.parquet"])
def test_read_and_write_reject_directory_with_unmanaged_files(spark, tmp_path, name):
    write_lines(tmp_path / name, [b"keep"])
    with pytest.raises(FileExistsError, match="not an earlier output"):
        create_stored_table(spark, tmp_path, [("01", 1)])
    with pytest.raises(FileExistsError, match="not an earlier output"):
        VersionedTable(spark, str(tmp_path), SCHEMA, "dep").read()
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [tmp_path / name]


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    dep = when(col("id") < 10, "01").otherwise("75")
    df = spark.range(200_000, numPartitions=8).select(
        dep.alias("dep"), F.hash("id").alias("n")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table = create_stored_table(spark, tmp_path, df)
    assert len(table.files(["75"])) >= 4
    assert len(table.files(["01"])) == 1


def test_pruned_scan_lists_only_requested_partitions(spark, tmp_path):
    table = create_stored_table(spark, tmp_path, [("01", 1), ("1", 2), ("75", 3)])
    df = table.read(["01", "2A"])
    assert [Path(path).parent.name for path in df.inputFiles()] == ["dep=01"]
    assert_rows_equal(df, [("01", 1)])
    assert_rows_equal(table.read(["2A"]), [])


@pytest.fixture
def table(spark, tmp_path):
    return create_stored_table(spark, tmp_path, [("01", 1), ("75", 2), (None, 3)])


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path, table
):
    snapshot_df = table.read()
    mtimes_before = get_parquet_file_mtimes(tmp_path)
    table.replace(spark.createDataFrame([("01", 10), ("75", 20)], SCHEMA), ["01", None])
    assert_rows_equal(table.read(), [("01", 10), ("75", 2), ("75", 20)])
    assert_rows_equal(snapshot_df, [("01", 1), ("75", 2), (None, 3)])
    assert mtimes_before.items() <= get_parquet_file_mtimes(tmp_path).items()
    assert len(table.unused_files()) == 2


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("n") > 1, raise_error("lost")).otherwise(0)
    failing_df = table.read().withColumn("n", failing_expr)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [("01", 1), ("75", 2), (None, 3)])


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for batch_id in range(3):
        table.append(spark.createDataFrame([("75", 9)], SCHEMA), batch_id)
    unchanged_files = table.files(["01", None])
    rows_before = table.read().collect()
    table.compact(max_small_files=2)
    assert len(table.files(["75"])) == 1
    assert table.files(["01", None]) == unchanged_files
    assert table.current().batch_id == 2
    assert_rows_equal(table.read(), rows_before)


def test_compaction_skips_large_files(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "SMALL_FILE_BYTES", 5000)
    table.replace(
        spark.range(5000).select(lit("75").alias("dep"), F.hash("id").alias("n"))
    )
    large_files = table.files()
    for _ in range(3):
        table.append(spark.createDataFrame([("75", 9)], SCHEMA))
    table.compact(max_small_files=2)
    assert set(large_files) < set(table.files()) and len(table.files()) == 2


def test_remove_superseded_deletes_only_files_written_and_replaced_by_current_run(
    spark, tmp_path, table
):
    previous_run_files = get_parquet_file_mtimes(tmp_path)
    writer = create_stored_table(spark, tmp_path, [("01", 4)])
    writer.replace(spark.createDataFrame([("01", 5)], SCHEMA))
    writer.remove_superseded(grace_seconds=3600)
    assert len(writer.unused_files()) == len(previous_run_files) + 1
    writer.remove_superseded(grace_seconds=0)
    assert {str(tmp_path / name) for name in previous_run_files} == set(
        writer.unused_files()
    )
    assert_rows_equal(table.read(), [("01", 5)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "rows")
