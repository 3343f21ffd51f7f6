"""The command line: ``python -m macadam --help`` lists the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from macadam.accidents import etl as accident_etl
from macadam.accidents import maintenance, steps, streams
from macadam.accidents import queries as accident_queries
from macadam.accidents.archive import Archive
from macadam.accidents.tables import CARACT, CSV_FORMAT, SPECS, USAGERS, USAGERS_UPDATES
from macadam.films import etl as film_etl
from macadam.films import queries as film_queries
from macadam.films.tables import MOVIES, RATINGS
from macadam.operators.aggregates import count_by
from macadam.plans.silver import read_silver, silver_table
from macadam.realestate import etl as property_etl
from macadam.realestate import queries as property_queries
from macadam.realestate.tables import MUTATIONS
from macadam.streaming.arrivals import read_file_stream
from macadam.taxi import etl as taxi_etl
from macadam.taxi import queries as taxi_queries
from macadam.taxi.tables import TRIPS, ZONES

Query = Callable[[SparkSession, str], DataFrame]
Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

_BIRTH_YEAR_BOUNDS = USAGERS.bounds["an_nais"]
_DATASETS = {
    "accidents": accident_etl,
    "taxi": taxi_etl,
    "sales": property_etl,
    "films": film_etl,
}
_SILVER_SPECS = (*SPECS, TRIPS, ZONES, MUTATIONS, RATINGS, MOVIES)


def get_query_registry() -> dict[str, Query]:
    """Every function that runs on a folder of Parquet tables, by name."""
    return {
        name: function
        for module in (
            accident_queries,
            steps,
            taxi_queries,
            property_queries,
            film_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def accidents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn accident CSV files into a quality report, silver tables and gold summaries."""
    csv_format = replace(CSV_FORMAT, encoding=args.encoding, multiline=args.multiline)
    bounds = {"an_nais": _BIRTH_YEAR_BOUNDS._replace(high=args.latest_birth_year)}
    result = accident_etl.run(
        spark, args.input_dir, args.output_dir, csv_format, bounds
    )
    return accident_etl.preview_summaries(result.summaries)


def taxi(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn Parquet files of trips and zones into silver tables and gold summaries."""
    return taxi_etl.combined(
        taxi_etl.run(spark, args.input_dir, args.output_dir).summaries
    )


def sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn gzip or plain CSV files of property sales into a silver table and gold summaries."""
    return property_etl.combined(
        property_etl.run(spark, args.input_dir, args.output_dir).summaries
    )


def films(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn CSV files of ratings and films into silver tables and gold summaries."""
    return film_etl.combined(
        film_etl.run(spark, args.input_dir, args.output_dir).summaries
    )


def summarise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a dataset's gold summaries anew from its silver tables."""
    job = _DATASETS[args.dataset]
    return job.combined(job.summarise(spark, args.silver_dir, args.gold_dir))


def correct_people(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet file or folder of corrections into the silver people."""
    updates = spark.read.schema(USAGERS_UPDATES.schema).parquet(args.updates_path)
    return count_by(
        maintenance.upsert_corrections(updates, args.silver_dir), ["status"]
    )


def recode_departments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Correct old-style department codes in the silver accidents."""
    return maintenance.normalize_department_codes(spark, args.silver_dir)


def reload_year(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add or replace one year of a monthly accident table from the silver accidents."""
    caract = read_silver(spark, args.silver_dir, CARACT)
    maintenance.reload_year(
        caract, args.table_dir, args.year, args.load_name, args.allow_empty
    )
    return maintenance.summarize_month_partitions(spark, args.table_dir)


def unused_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files in a silver folder that its tables no longer read."""
    tables = (silver_table(spark, args.silver_dir, spec) for spec in _SILVER_SPECS)
    paths = [(path,) for table in tables for path in table.unused_files()]
    return spark.createDataFrame(paths, "path string")


def _open_archive(spark: SparkSession, args: argparse.Namespace) -> Archive:
    return Archive(spark, args.archive_dir, any_line_end=not args.line_feeds_only)


def audit_headers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the wrong columns in the headers of raw accident files."""
    return _open_archive(spark, args).audit_headers()


def audit_encodings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tell the encoding of every raw file."""
    return Archive(spark, args.archive_dir).audit_encodings()


def load_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw accident files into bronze tables and a quarantine."""
    return _open_archive(spark, args).load_bronze(args.output_dir)


def clean_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw accident files of any layout into the four silver tables."""
    return _open_archive(spark, args).load_silver(args.output_dir)


def watch_accidents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the new rows of arriving accident CSV files to the silver accidents."""
    arrivals = read_file_stream(spark, args.inbox_dir, CARACT.schema, CSV_FORMAT)
    return streams.ingest_silver(arrivals, args.silver_dir, args.interval).result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one analysis on a silver folder, or on a folder of raw Parquet tables."""
    return get_query_registry()[args.name](spark, args.tables_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="macadam", description="Data jobs on Apache Spark."
    )
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="rows of the result to show"
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Job, *paths: str) -> argparse.ArgumentParser:
        command = jobs.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(path)
        return command

    command = add(accidents, "input_dir", "output_dir")
    command.add_argument("--encoding", default="UTF-8", choices=["UTF-8", "ISO-8859-1"])
    command.add_argument(
        "--multiline", action="store_true", help="cells may hold line breaks"
    )
    command.add_argument(
        "--latest-birth-year", type=int, default=_BIRTH_YEAR_BOUNDS.high
    )
    for job in (taxi, sales, films):
        add(job, "input_dir", "output_dir")

    command = add(summarise, "silver_dir", "gold_dir")
    command.add_argument("--dataset", choices=_DATASETS, default="accidents")
    add(correct_people, "silver_dir", "updates_path")
    add(recode_departments, "silver_dir")
    command = add(reload_year, "silver_dir", "table_dir")
    command.add_argument("year", type=int)
    command.add_argument("--load-name", default="current")
    command.add_argument(
        "--allow-empty", action="store_true", help="erase a year without rows"
    )
    add(unused_files, "silver_dir")
    command = add(watch_accidents, "inbox_dir", "silver_dir")
    command.add_argument(
        "--interval", help='keep watching, for instance every "1 minute"'
    )

    add(audit_encodings, "archive_dir")
    loads = (
        add(job, "archive_dir", "output_dir") for job in (load_archive, clean_archive)
    )
    for command in (add(audit_headers, "archive_dir"), *loads):
        command.add_argument(
            "--line-feeds-only", action="store_true", help="keep carriage returns"
        )

    names = add(query).add_subparsers(required=True, metavar="NAME", dest="name")
    for name, function in get_query_registry().items():
        names.add_parser(name, help=function.__doc__.partition("\n")[0]).add_argument(
            "tables_dir"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("macadam").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("macadam")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    result = args.job(spark, args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)
