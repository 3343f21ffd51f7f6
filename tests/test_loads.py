"""Tests for the ETL jobs that load source files into the silver and gold layers."""

import csv
import gzip
import json
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from macadam import cli
from macadam.accidents import etl, revision, sql
from macadam.accidents import queries as accident_queries
from macadam.accidents.tables import CARACT, SPECS, USAGERS, USAGERS_UPDATES
from macadam.films import etl as film_etl
from macadam.films import queries as film_queries
from macadam.films import sql as film_sql
from macadam.films.tables import MOVIES, RATINGS
from macadam.plans.gold import publish_summary
from macadam.plans.silver import read_silver
from macadam.realestate import etl as property_etl
from macadam.realestate import queries as property_queries
from macadam.realestate import sql as property_sql
from macadam.realestate.tables import MUTATIONS
from macadam.runtime import settings
from macadam.sources.delimited import write_csv
from macadam.sources.parquet import read_table
from macadam.taxi import etl as taxi_etl
from macadam.taxi import queries as taxi_queries
from macadam.taxi import sql as taxi_sql
from macadam.taxi.tables import TRIPS
from tests.awkward_files import (
    BOM,
    accident_row,
    unquoted_line,
    person_row,
    quoted_line,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_physical_plan,
    sql_rows,
    create_dataframe,
    write_lines,
    write_table,
)


@pytest.fixture(scope="module")
def finished_run(spark, typical_tables, tmp_path_factory):
    """Run the accident ETL on CSV exports of `typical_tables`; return the output path and result."""
    source_dir, output_dir = (
        tmp_path_factory.mktemp(name) for name in ("delivery", "output")
    )
    for spec in SPECS:
        with open(
            source_dir / f"{spec.name}-2024.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, delimiter=";")
            writer.writerow(["Num_Acc", *spec.columns[1:]])
            writer.writerows(sql_rows(f"FROM {spec.name}", typical_tables))
    return output_dir, etl.run(spark, str(source_dir), str(output_dir))


def write_source_batch(source_dir, **rows_by_table):
    for spec in SPECS:
        lines = [
            BOM + quoted_line(*spec.columns),
            *(unquoted_line(*row) for row in rows_by_table.get(spec.name, [])),
        ]
        write_lines(source_dir / f"{spec.name}-2024.csv", lines)
    return str(source_dir)


@pytest.mark.parametrize("spec", SPECS, ids=lambda spec: spec.name)
def test_silver_tables_are_cleaned_and_partitioned(
    spark, typical_tables, finished_run, spec
):
    output_dir, _ = finished_run
    silver_df = read_silver(spark, str(output_dir / "silver"), spec)
    assert_matches_sql(
        silver_df, f"{sql.CLEAN_CTES} FROM silver_{spec.name}", typical_tables
    )
    assert all(f"/{spec.partition_by}=" in name for name in silver_df.inputFiles())


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        pytest.param("weather", sql.FATALITY_RATE_BY_WEATHER, id="weather"),
        pytest.param("weekday_hour", sql.ACCIDENTS_BY_WEEKDAY_HOUR, id="weekday_hour"),
        pytest.param("department", sql.DEPARTMENT_RANKING, id="department"),
    ],
)
def test_summary_is_written_as_one_parquet_and_one_csv_file(
    typical_tables, finished_run, name, statement
):
    output_dir, result = finished_run
    summary_df = result.summaries[name]
    assert_matches_sql(summary_df, statement, typical_tables)
    assert len(summary_df.inputFiles()) == 1
    (csv_path,) = (output_dir / "gold" / name / "csv").glob("*.csv")
    expected_rows = [
        ["" if value is None else str(value) for value in row]
        for row in summary_df.collect()
    ]
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        summary_df.columns,
        *expected_rows,
    ]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_publish_summary_replaces_previous_version_only_on_success(
    spark, tmp_path, adaptive
):
    def read_published(summary_dir) -> tuple[list[int], list[str]]:
        (csv_path,) = (summary_dir / "csv").glob("*.csv")
        rows = spark.read.parquet(str(summary_dir / "parquet")).collect()
        return [row.id for row in rows], csv_path.read_text().split()

    failing_df = spark.range(5).filter("assert_true(id < 4) is null")
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        publish_summary(spark.range(2), ["id"], str(tmp_path))
        with pytest.raises((Py4JJavaError, PySparkException)):
            publish_summary(failing_df, ["id"], str(tmp_path))
        assert read_published(tmp_path) == ([0, 1], ["id", "0", "1"])
        publish_summary(spark.range(7, 8), ["id"], str(tmp_path))

    assert read_published(tmp_path) == ([7], ["id", "7"])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_replaced",
        "csv",
        "parquet",
    ]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert read_published(backup_dir) == ([0, 1], ["id", "0", "1"])


def test_load_report_matches_standalone_audits(typical_tables, finished_run):
    output_dir, result = finished_run
    report = json.loads((output_dir / "report.json").read_text())
    assert report == result.report
    assert [list(row) for row in report["preview"]] == [CARACT.columns] * 5

    table_reports = report["tables"].items()
    cleaning_counts = [
        (name, *table["cleaning"].values()) for name, table in table_reports
    ]
    numeric_stats = [
        column.values()
        for _, table in table_reports
        for column in table["before_bounds"]
    ]
    null_counts = [
        (name, *column.values())
        for name, table in table_reports
        for column in table["nulls"]
    ]
    assert_rows_equal(cleaning_counts, sql_rows(sql.CLEANING_AUDIT, typical_tables))
    assert_rows_equal(numeric_stats, sql_rows(sql.NUMERIC_SUMMARY, typical_tables))
    assert_rows_equal(null_counts, sql_rows(sql.NULL_PROFILE, typical_tables))


def test_rerun_fully_replaces_previous_output(spark, tmp_path):
    paris_accident = accident_row(1, 2024, 1)
    paris_accident[CARACT.columns.index("dep")] = "75"
    first_batch_dir = write_source_batch(
        tmp_path / "first", caract=[paris_accident], usagers=[person_row(1)]
    )
    fatality = person_row(2, grav=2)
    second_batch_dir = write_source_batch(
        tmp_path / "second", caract=[accident_row(2, 2024, 5)], usagers=[fatality]
    )
    output_dir = tmp_path / "output"

    cli.main(["accidents", first_batch_dir, str(output_dir)])
    result = etl.run(spark, second_batch_dir, str(output_dir))
    files = read_silver(spark, str(output_dir / "silver"), CARACT).inputFiles()
    assert [name.split("/")[-2] for name in files] == ["dep=01"]
    assert set(result.report["tables"]["lieux"]["cleaning"].values()) == {0}
    assert_rows_equal(
        etl.combined(result.summaries),
        [
            ("weather", 5, None, None, None, 1, 100.0, None),
            ("weekday_hour", None, "Fri", 7, None, 1, None, None),
            ("department", None, None, None, "01", 1, None, 1),
        ],
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_header_mismatch_in_one_file_leaves_all_silver_tables_unchanged(
    spark, tmp_path, adaptive
):
    source_dir = write_source_batch(
        tmp_path / "delivery", caract=[accident_row(1, 2024, 1)]
    )
    silver_dir = str(tmp_path / "silver")
    assert_rows_equal(
        etl.load_tables(spark, source_dir, silver_dir), [("caract", "01", 1, 1, 0)]
    )

    write_source_batch(tmp_path / "delivery", usagers=[person_row(2)])
    reversed_column_lines = [
        unquoted_line(*reversed(CARACT.columns)),
        unquoted_line(*reversed(accident_row(2, 2024, 1))),
    ]
    write_lines(tmp_path / "delivery" / "caract-2025.csv", reversed_column_lines)
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        with pytest.raises(Py4JJavaError, match="CSV header"):
            etl.run(spark, source_dir, str(tmp_path))
    assert_rows_equal(read_silver(spark, silver_dir, CARACT).select("num_acc"), [(1,)])
    assert_rows_equal(read_silver(spark, silver_dir, USAGERS), [])


def test_downstream_jobs_run_on_etl_silver_output(spark, tmp_path):
    legacy_dep_row = accident_row(1, 2024, 5)
    legacy_dep_row[CARACT.columns.index("dep")] = "1"
    source_dir = write_source_batch(
        tmp_path / "delivery", caract=[legacy_dep_row], usagers=[person_row(1)]
    )
    update_metadata = {"update_id": 1, "issued_at": datetime(2025, 1, 1)}
    fatality_update = {**update_metadata, "num_acc": 1, "id_usager": "p", "grav": 2}
    write_table(tmp_path, USAGERS_UPDATES, [fatality_update])
    output_dir = str(tmp_path / "output")

    etl.run(spark, source_dir, output_dir)
    cli.main(
        [
            "correct-people",
            f"{output_dir}/silver",
            str(tmp_path / "usagers_updates.parquet"),
        ]
    )
    cli.main(["recode-departments", f"{output_dir}/silver"])
    cli.main(["summarise", f"{output_dir}/silver", f"{output_dir}/gold"])
    reload_args = [
        "reload-year",
        f"{output_dir}/silver",
        f"{output_dir}/monthly",
        "2024",
    ]
    cli.main(["--save", f"{output_dir}/months", *reload_args])
    assert_rows_equal(
        read_silver(spark, f"{output_dir}/silver", USAGERS).select("grav"), [(2,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/gold/weather/parquet"), [(5, 1, 100.0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/gold/department/parquet"), [("01", 1, 1)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/months"), [(2024, 1, "current", 1, 1)]
    )

    stale_update = {
        **fatality_update,
        "update_id": 2,
        "issued_at": datetime(2022, 1, 1),
        "grav": 1,
    }
    update_batches = [
        create_dataframe(spark, USAGERS_UPDATES.schema, [update])
        for update in (fatality_update, stale_update)
    ]
    assert_rows_equal(
        revision.run(spark, source_dir, update_batches, output_dir).drop(
            "n_accidents", "rank"
        ),
        [("loaded", "1", 1, 0), ("corrected", "1", 1, 1), ("recoded", "01", 1, 1)],
    )
    assert_rows_equal(
        etl.run(spark, source_dir, output_dir).summaries["weather"], [(5, 1, 0.0)]
    )
    cli.main(["--save", f"{output_dir}/unused", "unused-files", f"{output_dir}/silver"])
    assert spark.read.parquet(f"{output_dir}/unused").count() == 8


def assert_reads_silver_without_deduplication(result_df, statement, tables):
    assert_matches_sql(result_df, statement, tables)
    assert "functions=[]" not in get_final_physical_plan(result_df)


def test_accident_queries_skip_deduplication_on_silver(
    spark, typical_tables, finished_run
):
    silver_dir = str(finished_run[0] / "silver")
    query = accident_queries.person_profile
    assert "functions=[]" in get_final_physical_plan(query(spark, typical_tables))
    assert_reads_silver_without_deduplication(
        query(spark, silver_dir), sql.CASUALTIES_BY_AGE_AND_CATEGORY, typical_tables
    )
    denormalized_df = accident_queries.four_table_join(spark, silver_dir)
    assert_reads_silver_without_deduplication(
        denormalized_df, sql.DENORMALIZED_PEOPLE, typical_tables
    )


JOBS = {
    "taxi": (TRIPS, f"{taxi_sql.VALID_TRIPS_CTE} FROM trips"),
    "sales": (MUTATIONS, f"{property_sql.SALES} FROM sales"),
    "films": (RATINGS, f"{film_sql.RATING_CTES} FROM votes"),
}


@pytest.mark.parametrize(
    ("job", "query", "statement"),
    [
        ("taxi", taxi_queries.taxi_top_routes, taxi_sql.TOP_ROUTES),
        ("sales", property_queries.property_type_share, property_sql.TYPE_SHARES),
        ("films", film_queries.genre_popularity, film_sql.GENRE_POPULARITY),
    ],
    ids=list(JOBS),
)
def test_job_writes_load_report_and_reusable_silver_tables(
    spark, typical_tables, tmp_path, job, query, statement
):
    (spec, valid_rows_sql), source_dir, output_dir = (
        JOBS[job],
        typical_tables,
        tmp_path / "output",
    )
    if job != "taxi":
        source_dir = str(tmp_path / "delivery")
        for table in (spec, MOVIES):
            df = read_table(spark, typical_tables, table)
            write_csv(df, f"{source_dir}/{table.name}-1", compression="gzip")

    cli.main(["--save", str(tmp_path / "first"), job, source_dir, str(output_dir)])
    n_read, n_valid = (
        len(sql_rows(sql_text, typical_tables))
        for sql_text in (f"FROM {spec.name}", valid_rows_sql)
    )
    report = json.loads((output_dir / "report.json").read_text())
    assert report == {
        "n_read": n_read,
        "n_removed": n_read - n_valid,
        "n_kept": n_valid,
    }
    assert_reads_silver_without_deduplication(
        query(spark, f"{output_dir}/silver"), statement, typical_tables
    )

    summary_args = [
        "summarise",
        "--dataset",
        job,
        f"{output_dir}/silver",
        f"{output_dir}/gold",
    ]
    cli.main(["--save", str(tmp_path / "again"), *summary_args])
    original_df, recomputed_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("first", "again")
    )
    assert_rows_equal(recomputed_df, original_df.collect())


def test_missing_source_table_fails_without_writing_output(spark, tmp_path):
    write_lines(
        tmp_path / "delivery" / "caract-2024.csv", [unquoted_line(*CARACT.columns)]
    )
    with pytest.raises(FileNotFoundError, match="lieux"):
        etl.run(spark, str(tmp_path / "delivery"), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_taxi_load_assigns_each_row_its_first_matching_outcome(spark, tmp_path):
    valid_trip = {
        "pickup_at": datetime(2024, 1, 31, 23, 50),
        "dropoff_at": datetime(2024, 2, 1),
        **dict.fromkeys(
            ["trip_distance", "fare_amount", "tip_amount", "total_amount"], 1.0
        ),
    }
    invalid_trip = {**valid_trip, "trip_distance": float("nan"), "tip_amount": -1.0}
    trips_by_month = {
        "2024-01": [
            valid_trip,
            valid_trip,
            invalid_trip,
            invalid_trip,
            {**invalid_trip, "dropoff_at": None},
        ],
        "2024-02": [valid_trip, {**valid_trip, "total_amount": float("inf")}],
    }
    for month, trips in trips_by_month.items():
        (tmp_path / month).mkdir()
        write_table(
            tmp_path / month, TRIPS, [{**trip, "file_month": month} for trip in trips]
        )

    silver_dir = str(tmp_path / "silver")
    outcomes_df = taxi_etl.load_silver(
        spark, [str(tmp_path / month) for month in trips_by_month], silver_dir
    )
    assert_rows_equal(
        outcomes_df,
        [
            ("2024-01", "kept", 1),
            ("2024-01", "duplicate", 2),
            ("2024-01", "bad_distance", 1),
            ("2024-01", "bad_time", 1),
            ("2024-02", "kept", 1),
            ("2024-02", "bad_amount", 1),
        ],
    )
    silver_df = read_silver(spark, silver_dir, TRIPS).select("file_month", "pickup_at")
    assert_rows_equal(
        silver_df, [(month, valid_trip["pickup_at"]) for month in trips_by_month]
    )


def test_sales_load_reads_gzip_and_drops_nominal_prices_and_invalid_rows(
    spark, tmp_path
):
    lines = [
        ",".join(MUTATIONS.columns),
        *['a,2024-05-01,100000,01000,,01,"Local, commerce",50,'] * 2,
        "b,2024-05-01,1,01000,,01,Maison,50,2",
        "c,2024-05-01,100000,01000,,01,Maison,0,2",
        "d,,100000,01000,,01,Maison,50,2",
    ]
    (tmp_path / "mutations.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    property_etl.load(spark, str(tmp_path), str(tmp_path / "silver"))
    silver_df = read_silver(spark, str(tmp_path / "silver"), MUTATIONS)
    expected_sale = (
        "a",
        date(2024, 5, 1),
        1e5,
        "01000",
        None,
        "01",
        "Local, commerce",
        50,
        None,
        2000.0,
    )
    assert_rows_equal(silver_df, [expected_sale])


def test_film_load_left_joins_ratings_to_movies(spark, tmp_path):
    rating_lines = [b"1,7,4.5,2023-12-31 23:59:59"] * 2 + [
        b"1,8,1,2024-01-01",
        b"2,7,45,2024-01-01",
    ]
    write_lines(
        tmp_path / "ratings.csv", [b"userId,movieId,rating,rated_at", *rating_lines]
    )
    write_lines(
        tmp_path / "movies.csv", [b"movieId,title,genres", '7,"É, ""2""",War'.encode()]
    )
    film_etl.load(spark, str(tmp_path), str(tmp_path / "silver"))
    assert_rows_equal(
        read_silver(spark, str(tmp_path / "silver"), RATINGS),
        [
            (1, 7, 4.5, datetime(2023, 12, 31, 23, 59, 59), 2023, 'É, "2"', "War"),
            (1, 8, 1.0, datetime(2024, 1, 1), 2024, None, None),
        ],
    )


def test_cli_saves_named_query_result(spark, typical_tables, tmp_path):
    output_dir = str(tmp_path / "ranking")
    cli.main(["--save", output_dir, "query", "department_ranking", typical_tables])
    assert_matches_sql(
        spark.read.parquet(output_dir), sql.DEPARTMENT_RANKING, typical_tables
    )
