"""Streaming output matches the batch result regardless of arrival order or failure point."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macadam import cli
from macadam.accidents import sql, streams
from macadam.accidents.tables import CARACT, USAGERS, USAGERS_UPDATES
from macadam.operators.cleaning import clean_rows
from macadam.plans.silver import read_silver
from macadam.runtime import settings
from macadam.sources import versioned
from macadam.sources.parquet import read_table
from macadam.sources.storage import Location
from macadam.streaming import sinks
from macadam.streaming.arrivals import read_file_stream
from macadam.taxi import sql as taxi_sql
from macadam.taxi import streams as taxi_streams
from macadam.taxi.tables import TRIPS, ZONES
from tests.awkward_files import accident_row, unquoted_line
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_input_records_for_job_group,
    create_dataframe,
    write_lines,
    write_table,
)


@pytest.fixture
def check_stream(spark, awkward_tables, tmp_path, monkeypatch):
    """Return a function that checks a streaming job's output against its reference SQL.

    Input rows are shuffled across three files. The job is interrupted once after and once
    before publishing its output, then restarted and run to completion.
    """
    input_dir = tmp_path / "inbox"
    original_move_to = Location.move_to

    def fail_before_publish(source, target):
        raise InterruptedError

    def fail_after_publish(source, target):
        original_move_to(source, target)
        raise InterruptedError

    def check(spec, job, reference_sql):
        def run_job():
            stream_df = read_file_stream(
                spark, str(input_dir), spec.schema, files_per_batch=1
            )
            return job(stream_df, str(tmp_path / "table")).result()

        rows = pq.read_table(Path(awkward_tables, f"{spec.name}.parquet")).to_pylist()
        random.Random(0).shuffle(rows)
        for batch_index in range(3):
            (input_dir / str(batch_index)).mkdir(parents=True)
            write_table(input_dir / str(batch_index), spec, rows[batch_index::3])

        for failing_move_to in (fail_after_publish, fail_before_publish):
            with monkeypatch.context() as patch:
                patch.setattr(Location, "move_to", failing_move_to)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_job()
        assert_matches_sql(run_job(), reference_sql, awkward_tables)

    return check


def test_department_counts(check_stream):
    check_stream(CARACT, streams.department_counts, sql.DEPARTMENT_YEAR_COUNTS)


def test_casualties_by_weather(spark, awkward_tables, check_stream):
    def job(usagers, path):
        caract = clean_rows(read_table(spark, awkward_tables, CARACT), CARACT)
        return streams.stream_casualties_by_weather(usagers, caract, path)

    check_stream(USAGERS, job, sql.CASUALTIES_BY_WEATHER)


def test_casualties_by_weather_consumes_batches_when_accidents_are_empty(
    spark, empty_tables, tmp_path
):
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox",
        USAGERS,
        ({"num_acc": accident_id} for accident_id in range(100_000)),
    )
    usagers = read_file_stream(spark, str(tmp_path / "inbox"), USAGERS.schema)
    caract = read_table(spark, empty_tables, CARACT)
    live_table = streams.stream_casualties_by_weather(
        usagers, caract, str(tmp_path / "table")
    )
    assert_rows_equal(live_table.result(), [])
    assert live_table.query.lastProgress.stateOperators[0].numRowsUpdated == 100_000


def test_silver_ingest(check_stream):
    check_stream(CARACT, streams.ingest_silver, sql.STORED_ACCIDENTS)


def test_latest_corrections(check_stream):
    check_stream(USAGERS_UPDATES, streams.latest_corrections, sql.LATEST_CORRECTIONS)


def write_batch_and_read_stream(spark, input_dir, spec, batch_name, rows):
    (input_dir / batch_name).mkdir(parents=True)
    write_table(input_dir / batch_name, spec, rows)
    return read_file_stream(spark, str(input_dir), spec.schema, files_per_batch=1)


def test_small_batch_skips_unrelated_accident_files(spark, tmp_path):
    caract = create_dataframe(
        spark, CARACT.schema, ({"num_acc": n, "atm": n % 2} for n in range(30_000))
    )
    usagers = write_batch_and_read_stream(
        spark, tmp_path / "in", USAGERS, "a", [{"num_acc": 1}, {"num_acc": 29_999}]
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        live_table = streams.stream_casualties_by_weather(
            usagers, caract, str(tmp_path / "table")
        )
    assert_rows_equal(live_table.result(), [(1, 2, 0, 0.0)])
    assert (
        2000 <= count_input_records_for_job_group(spark, live_table.query.runId) < 3000
    )


def test_late_correction_rewrites_only_one_file(spark, tmp_path, monkeypatch):
    def upsert_batch(batch_name, accident_ids, update_id):
        common_fields = {
            "update_id": update_id,
            "issued_at": datetime(2024, 1, 1),
            "id_usager": "a",
        }
        rows = (
            {**common_fields, "num_acc": accident_id} for accident_id in accident_ids
        )
        updates_df = write_batch_and_read_stream(
            spark, tmp_path / "in", USAGERS_UPDATES, batch_name, rows
        )
        live_table = streams.latest_corrections(updates_df, str(tmp_path / "table"))
        return live_table.result(), set(live_table.table.files())

    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 500)
    monkeypatch.setattr(versioned, "SMALL_FILE_BYTES", 500)
    _, files_before = upsert_batch("a", range(10_000), update_id=1)
    stored_df, files_after = upsert_batch("b", [1234, 20_000], update_id=2)
    assert len(files_before) == 20 and len(files_before - files_after) == 1
    assert_rows_equal(stored_df.groupBy("update_id").count(), [(1, 9999), (2, 2)])


def test_small_batches_are_compacted_and_old_files_removed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "RETENTION_SECONDS", 0)
    for accident_id in range(11):
        caract = write_batch_and_read_stream(
            spark, tmp_path / "in", CARACT, str(accident_id), [{"num_acc": accident_id}]
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        live_table = streams.ingest_silver(caract, str(tmp_path / "silver"))
    assert_rows_equal(live_table.result().select("num_acc"), zip(range(11)))
    assert len(live_table.table.files()) == 3 and not live_table.table.unused_files()
    assert len(list(tmp_path.glob("silver/caract/versions/*.json"))) == 1


def test_hourly_taxi_revenue(spark, awkward_tables, check_stream):
    def job(trips, path):
        return taxi_streams.hourly_revenue(
            trips, read_table(spark, awkward_tables, ZONES), path
        )

    check_stream(TRIPS, job, taxi_sql.HOURLY_REVENUE)


def test_running_stream_updates_table_and_uses_rocksdb_state_store(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_file_stream(spark, str(input_dir), CARACT.schema)
    live_table = streams.department_counts(
        stream_df, str(tmp_path / "table"), interval="200 milliseconds"
    )
    try:
        for batch_name, accident_ids, expected_count in (
            ("a", [1, 1, 2], 2),
            ("b", [2], 2),
            ("c", [1, 3], 3),
        ):
            write_table(
                tmp_path, CARACT, [{"num_acc": n, "dep": "01"} for n in accident_ids]
            )
            (tmp_path / "caract.parquet").rename(input_dir / f"{batch_name}.parquet")
            live_table.query.processAllAvailable()
            assert_rows_equal(live_table.read(), [("01", None, expected_count)])
        assert (
            "rocksdbGetCount"
            in live_table.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        live_table.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ingests_files_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    for accident_id, modified_at in (
        (1, datetime(2024, 6, 1)),
        (2, datetime(2020, 1, 1)),
    ):
        path = input_dir / f"caract-{accident_id}.csv"
        write_lines(
            path,
            [
                unquoted_line(*CARACT.columns),
                unquoted_line(*accident_row(accident_id, 2024, 1)),
            ],
        )
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        cli.main(["watch-accidents", str(input_dir), table_path])
    stored_df = read_silver(spark, table_path, CARACT)
    assert_rows_equal(stored_df.select("num_acc", "lat"), [(1, 48.85), (2, 48.85)])
