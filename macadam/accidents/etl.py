"""Accident ETL job: builds a quality report, silver tables and three gold summaries from CSV."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, desc

from macadam.accidents.geography import department_ranking
from macadam.accidents.severity import compute_fatality_rate_by_weather
from macadam.accidents.tables import CARACT, CSV_FORMAT, SPECS, USAGERS
from macadam.accidents.timeline import count_accidents_by_weekday_hour
from macadam.operators.aggregates import union_with_label
from macadam.operators.cleaning import to_silver
from macadam.operators.ranking import top_n
from macadam.plans import gold, silver
from macadam.runtime import run_concurrently
from macadam.sources.delimited import CsvFormats, read_raw_table
from macadam.spec import Bounds, TableSpec

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Sort columns for each summary: the measure, followed by the tie-breakers.
_SUMMARY_SORT_COLUMNS = {
    "weather": ("pct_killed", "atm"),
    "weekday_hour": ("n_accidents", "weekday", "hour"),
    "department": ("n_accidents", "dep"),
}


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    csv_format: CsvFormats = CSV_FORMAT,
    bounds: Mapping[str, Bounds] | None = None,
) -> gold.JobResult:
    """Run the full job, overwriting ``silver``, ``gold`` and ``report.json`` in ``output_dir``.

    Each file is parsed once: report metrics are collected during the silver write, and the
    summaries are computed from the persisted silver tables. An invalid header fails the job.
    ``bounds`` overrides valid ranges by column name, e.g. birth years for a newer data release.
    """
    report = load(spark, input_dir, output_dir, csv_format, bounds)
    return gold.JobResult(
        summarise(spark, f"{output_dir}/silver", f"{output_dir}/gold"), report
    )


def load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    csv_format: CsvFormats = CSV_FORMAT,
    bounds: Mapping[str, Bounds] | None = None,
) -> dict[str, Any]:
    """Overwrite ``silver`` and ``report.json``. If any table fails, all four remain unchanged."""
    raw_dfs = {
        spec.name: read_raw_table(spark, input_dir, spec, csv_format) for spec in SPECS
    }

    def write_and_profile(spec: TableSpec) -> tuple[str, dict[str, Any]]:
        profile = silver_load.store_profiled(
            raw_dfs[spec.name], spec.with_bounds(bounds or {})
        )
        log.info("%s: %s", spec.name, profile.cleaning)
        return spec.name, asdict(profile)

    with silver.SilverLoad(spark, f"{output_dir}/silver") as silver_load:
        report = {
            "preview": [
                row.asDict() for row in raw_dfs[CARACT.name].take(PREVIEW_ROWS)
            ],
            "tables": dict(run_concurrently(spark, write_and_profile, SPECS)),
        }
    return gold.publish_report(spark, report, output_dir)


def summarise(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> dict[str, DataFrame]:
    """Write the three gold summaries from the current silver tables."""
    caract, usagers = (
        silver.read_silver(spark, silver_dir, spec) for spec in (CARACT, USAGERS)
    )
    return write_gold_tables(caract, usagers, gold_dir)


def load_table(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str,
    spec: TableSpec,
    csv_format: CsvFormats = CSV_FORMAT,
) -> DataFrame:
    """Overwrite one silver table from its CSV files and return the persisted table."""
    silver.load_silver(
        read_raw_table(spark, input_dir, spec, csv_format), spec, silver_dir
    )
    return silver.read_silver(spark, silver_dir, spec)


def load_tables(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str,
    specs: Sequence[TableSpec] = SPECS,
    csv_format: CsvFormats = CSV_FORMAT,
) -> DataFrame:
    """Overwrite the silver tables from their CSV files and return per-partition statistics."""

    def write_table(spec: TableSpec) -> None:
        silver_load.store(
            to_silver(read_raw_table(spark, input_dir, spec, csv_format), spec), spec
        )

    with silver.SilverLoad(spark, silver_dir) as silver_load:
        run_concurrently(spark, write_table, specs)
    reports = {
        spec.name: silver.partition_report(
            silver.read_silver(spark, silver_dir, spec), spec
        )
        for spec in specs
    }
    return union_with_label(reports, "table_name").withColumnRenamed(
        "n_keys", "n_accidents"
    )


def write_gold_tables(
    caract: DataFrame, usagers: DataFrame, gold_dir: str
) -> dict[str, DataFrame]:
    """Write the three full summaries as Parquet and CSV and return the persisted tables."""
    summaries = {
        "weather": compute_fatality_rate_by_weather(caract, usagers),
        "weekday_hour": count_accidents_by_weekday_hour(caract),
        "department": department_ranking(caract),
    }
    summaries_with_order = {
        name: (df, _get_sort_order(name)) for name, df in summaries.items()
    }
    return gold.publish_summaries(caract.sparkSession, summaries_with_order, gold_dir)


def combined(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summaries, with the summary name in ``analysis`` and the count in ``n``."""
    return _union_summaries(summaries).select(
        "analysis", "atm", "weekday", "hour", "dep", "n", "pct_killed", "rank"
    )


def preview_summaries(summaries: Mapping[str, DataFrame], n: int = 20) -> DataFrame:
    """Union the top ``n`` rows of each summary, with their row number in ``position``."""
    previews = {
        name: top_n(df, _get_sort_order(name), n) for name, df in summaries.items()
    }
    return _union_summaries(previews).select(
        "analysis", "position", "atm", "weekday", "hour", "dep", "n", "pct_killed"
    )


def _union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(summaries, "analysis").withColumn(
        "n", coalesce("n_people", "n_accidents")
    )


def _get_sort_order(name: str) -> list[Column]:
    measure, *tie_breakers = _SUMMARY_SORT_COLUMNS[name]
    return [desc(measure), *map(asc_nulls_last, tie_breakers)]
