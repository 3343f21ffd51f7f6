"""Publish gold summaries as single files for end users."""

import json
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from macadam.functions import ColumnOrName
from macadam.runtime import run_concurrently
from macadam.sources.delimited import write_csv
from macadam.sources.parquet import store
from macadam.sources.storage import Location, check_replaceable

_FORMATS = ("parquet", "csv")

Summaries = Mapping[str, tuple[DataFrame, Sequence[ColumnOrName]]]
"""Mapping of summary name to its DataFrame and sort columns."""


class JobResult(NamedTuple):
    """A job's published summaries, keyed by name, and its load report."""

    summaries: dict[str, DataFrame]
    report: dict[str, Any]


def publish_report(
    spark: SparkSession, report: dict[str, Any], output_dir: str
) -> dict[str, Any]:
    """Write ``report.json`` and return the report."""
    (Location(spark, output_dir) / "report.json").write_text(
        json.dumps(report, indent=2)
    )
    return report


def publish_summaries(
    spark: SparkSession, summaries: Summaries, gold_dir: str
) -> dict[str, DataFrame]:
    """Publish summaries concurrently to ``<gold_dir>/<name>`` and return the written data."""

    def publish(name: str) -> tuple[str, DataFrame]:
        return name, publish_summary(*summaries[name], f"{gold_dir}/{name}")

    return dict(run_concurrently(spark, publish, summaries))


def publish_summary(
    summary: DataFrame, order_by: Sequence[ColumnOrName], path: str
) -> DataFrame:
    """Replace ``<path>/parquet`` and ``<path>/csv`` with one sorted file each and return the data.

    The summary is computed once, in parallel. Each file is then written by a single task, so use
    this for aggregates, not row-level data.

    Both files are staged first, so a failed summary leaves the previous output intact. On success,
    the previous output is archived under ``<path>/_replaced``.
    """
    spark = summary.sparkSession
    target_dir = Location(spark, path)
    for file_format in _FORMATS:
        check_replaceable(spark, (target_dir / file_format).path)

    staging_dir = target_dir.temporary_folder("_draft")
    try:
        df = store(
            summary.repartition(1).sortWithinPartitions(*order_by),
            f"{staging_dir.path}/parquet",
        )
        write_csv(
            df.coalesce(1).sortWithinPartitions(*order_by), f"{staging_dir.path}/csv"
        )
        archive_dir = target_dir / f"_replaced/{uuid4().hex}"
        for file_format in _FORMATS:
            if (target_dir / file_format).exists():
                (target_dir / file_format).move_to(archive_dir / file_format)
            (staging_dir / file_format).move_to(target_dir / file_format)
    finally:
        staging_dir.remove(recursive=True)
    return spark.read.schema(summary.schema).parquet(f"{target_dir.path}/parquet")
