from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from macadam.accidents import maintenance
from macadam.accidents.tables import CARACT, USAGERS, USAGERS_UPDATES
from macadam.plans.silver import load_silver, silver_table
from macadam.sources import versioned
from macadam.sources.storage import Location
from tests.support import (
    assert_rows_equal,
    get_parquet_file_mtimes,
    count_input_records,
    create_dataframe,
)


def create_accidents_df(spark, columns, values):
    rows = ({"num_acc": 1, **dict(zip(columns, row))} for row in values)
    return create_dataframe(spark, CARACT.silver_schema, rows)


def test_reload_year_fully_overwrites_only_the_target_year(spark, tmp_path):
    path = str(tmp_path)
    partition_cols = ["an", "mois"]
    maintenance.overwrite_month_partitions(
        create_accidents_df(spark, partition_cols, [(2023, 1), (None, None)]),
        path,
        "history",
    )
    mtimes_before = get_parquet_file_mtimes(tmp_path)

    maintenance.reload_year(
        create_accidents_df(spark, partition_cols, [(2024, 1), (2024, 13)]),
        path,
        2024,
        "first",
    )
    maintenance.reload_year(
        create_accidents_df(spark, partition_cols, [(2024, 1), (2023, 1)]),
        path,
        2024,
        "second",
    )
    assert mtimes_before.items() <= get_parquet_file_mtimes(tmp_path).items()
    assert_rows_equal(
        maintenance.summarize_month_partitions(spark, path),
        [
            (2023, 1, "history", 1, 1),
            (None, None, "history", 1, 1),
            (2024, 1, "second", 1, 1),
        ],
    )


def test_failed_or_empty_reload_preserves_existing_data(spark, tmp_path):
    path = str(tmp_path)
    batch_df = create_accidents_df(spark, ["an", "mois"], [(2024, 1)])
    maintenance.reload_year(batch_df, path, 2024, "first")
    with pytest.raises(ValueError, match="erase"):
        maintenance.reload_year(
            batch_df.withColumn("an", lit(2023)), path, 2024, "wrong"
        )
    with pytest.raises(SparkRuntimeException, match="lost"):
        failing_df = batch_df.withColumn(
            "lum", when(col("an") > 0, raise_error("lost")) + 1
        )
        maintenance.reload_year(failing_df, path, 2024, "broken")
    assert_rows_equal(
        maintenance.summarize_month_partitions(spark, path), [(2024, 1, "first", 1, 1)]
    )

    maintenance.reload_year(batch_df.limit(0), path, 2024, "meant", allow_empty=True)
    assert_rows_equal(maintenance.summarize_month_partitions(spark, path), [])


def test_normalize_department_codes_writes_only_changed_rows(spark, tmp_path):
    silver_dir = str(tmp_path)
    table = silver_table(spark, silver_dir, CARACT)
    table.replace(
        create_accidents_df(
            spark, ["dep"], [("1",), ("01",), ("201",), ("0",), ("75",), (None,)]
        )
    )
    unchanged_files = table.files(["01", "0", "75", None])

    assert_rows_equal(
        maintenance.normalize_department_codes(spark, silver_dir),
        [("01", 2, 1), ("2A", 1, 1), ("0", 1, 0), ("75", 1, 0), (None, 1, 0)],
    )
    assert set(unchanged_files) < set(table.files())

    mtimes_before = get_parquet_file_mtimes(tmp_path)
    rerun_df = maintenance.normalize_department_codes(spark, silver_dir)
    assert {row.n_changed for row in rerun_df.collect()} == {0}
    assert get_parquet_file_mtimes(tmp_path) == mtimes_before


@pytest.fixture
def people(spark, tmp_path):
    table = silver_table(spark, str(tmp_path), USAGERS)
    initial_values = [("a", 1, 1), ("a", 2, 4), ("b", 1, 1), (None, 1, 1), ("c", 3, 1)]
    rows = (
        dict(zip(["id_usager", "catu", "grav"], values), num_acc=1)
        for values in initial_values
    )
    load_silver(create_dataframe(spark, USAGERS.schema, rows), USAGERS, str(tmp_path))
    return table


@pytest.fixture
def corrections(spark):
    def create_update(update_id, day, person_id, **values):
        metadata = {"update_id": update_id, "issued_at": datetime(2024, 1, day)}
        return {**metadata, "num_acc": 1, "id_usager": person_id, **values}

    rows = [
        create_update(9, 1, "a", catu=1, grav=3),
        create_update(1, 2, "a", catu=1, grav=4),
        create_update(2, 2, "a", grav=2, an_nais=9999),
        create_update(3, 1, "new", catu=3, grav=3),
        create_update(4, 1, None, catu=1, grav=2),
    ]
    return create_dataframe(spark, USAGERS_UPDATES.schema, rows)


def test_upsert_replaces_all_rows_of_a_person_with_latest_correction(
    people, corrections, tmp_path
):
    pedestrian_files = people.files([3])
    corrected_df = maintenance.upsert_corrections(corrections, str(tmp_path))
    assert_rows_equal(
        corrected_df.select("id_usager", "catu", "grav", "an_nais", "status"),
        [
            ("a", None, 2, None, "updated"),
            ("new", 3, 3, None, "inserted"),
            ("b", 1, 1, None, "kept"),
            (None, 1, 1, None, "kept"),
            ("c", 3, 1, None, "kept"),
        ],
    )
    assert set(pedestrian_files) < set(people.files([3]))

    first_run_rows = people.read().collect()
    maintenance.upsert_corrections(corrections, str(tmp_path))
    assert_rows_equal(people.read(), first_run_rows)


def test_upsert_ignores_late_arriving_stale_corrections(people, corrections, tmp_path):
    latest_df = maintenance.upsert_corrections(
        corrections.filter("update_id = 2"), str(tmp_path)
    )
    files_before = people.files()
    stale_df = corrections.filter("update_id IN (1, 9)")
    assert_rows_equal(
        maintenance.upsert_corrections(stale_df, str(tmp_path)), latest_df.collect()
    )
    assert people.files() == files_before


def test_single_row_upsert_reads_and_rewrites_one_key_range(
    spark, corrections, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 1000)
    rows = (
        {"num_acc": n * 7919 % 20_000, "id_usager": "a", "catu": 1}
        for n in range(20_000)
    )
    load_silver(create_dataframe(spark, USAGERS.schema, rows), USAGERS, str(tmp_path))
    table = silver_table(spark, str(tmp_path), USAGERS)
    files_before = set(table.files())
    correction_df = corrections.filter("update_id = 9")

    assert (
        count_input_records(
            spark, lambda: maintenance.upsert_corrections(correction_df, str(tmp_path))
        )
        < 5000
    )
    assert len(files_before) == 20 and len(files_before - set(table.files())) == 1
    assert_rows_equal(table.read().groupBy("grav").count(), [(None, 19_999), (3, 1)])


def test_upsert_requires_existing_table(corrections, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        maintenance.upsert_corrections(corrections, str(tmp_path))


def test_interrupted_upsert_leaves_table_unchanged(
    people, corrections, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    rows_before = people.read().collect()
    monkeypatch.setattr(Location, "move_to", raise_interrupted)
    with pytest.raises(InterruptedError):
        maintenance.upsert_corrections(corrections, str(tmp_path))
    assert_rows_equal(people.read(), rows_before)
    assert people.unused_files()
