"""Revision job: load the accident tables, upsert corrections and normalize department codes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from macadam.accidents import etl, maintenance
from macadam.accidents.geography import department_ranking
from macadam.accidents.severity import CASUALTY_COLUMNS, count_casualties_by
from macadam.accidents.tables import CARACT, CSV_FORMAT, USAGERS
from macadam.operators.aggregates import union_with_label
from macadam.operators.cleaning import nullify_empty_strings
from macadam.operators.joins import join_on
from macadam.plans.silver import read_silver
from macadam.sources.delimited import CsvFormats


def run(
    spark: SparkSession,
    input_dir: str,
    corrections: Iterable[DataFrame],
    output_dir: str,
    csv_format: CsvFormats = CSV_FORMAT,
) -> DataFrame:
    """Load the silver tables, update them in place and build the gold tables from the result.

    Each item in ``corrections`` is a batch of person updates; batch order does not matter.
    Returns the ``summarize_departments`` output after each ``stage``: loaded, corrected, recoded.
    """
    silver_dir = f"{output_dir}/silver"
    etl.load(spark, input_dir, output_dir, csv_format)
    summaries = {"loaded": summarize_departments(spark, silver_dir)}
    for updates in corrections:
        maintenance.upsert_corrections(nullify_empty_strings(updates), silver_dir)
    summaries["corrected"] = summarize_departments(spark, silver_dir)
    maintenance.normalize_department_codes(spark, silver_dir)
    summaries["recoded"] = summarize_departments(spark, silver_dir)
    etl.summarise(spark, silver_dir, f"{output_dir}/gold")
    return union_with_label(summaries, "stage")


def summarize_departments(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Return accident count, rank and casualty counts per department from current silver data."""
    caract, usagers = (
        read_silver(spark, silver_dir, spec) for spec in (CARACT, USAGERS)
    )
    ranking = department_ranking(caract)
    casualties = count_casualties_by(caract, usagers, ["dep"])
    return join_on(ranking, casualties, ["dep"], "left", match_nulls=True).fillna(
        0, list(CASUALTY_COLUMNS)
    )
