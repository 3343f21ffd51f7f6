"""Load typed raw rows into silver tables. Loads, merges and streams all use the same layout."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
)

from macadam.functions.numbers import total
from macadam.operators import cleaning, profiling
from macadam.sources.parquet import read_table
from macadam.sources.storage import Location
from macadam.sources.versioned import Files, VersionedTable
from macadam.spec import TableSpec

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadProfile:
    """Data quality metrics observed during a load.

    Attributes:
        cleaning: Counts of raw, duplicate, null-key, removed and clean rows.
        before_bounds: Count, mean, standard deviation, min and max of each bounded column, before
            its bounds are applied.
        nulls: Null counts for each column of the written table.
    """

    cleaning: dict[str, int]
    before_bounds: list[dict[str, Any]]
    nulls: list[dict[str, Any]]


def silver_table(
    spark: SparkSession, silver_dir: str, spec: TableSpec
) -> VersionedTable:
    """Return the table at ``<silver_dir>/<name>`` with the layout defined by ``spec``."""
    return VersionedTable(
        spark,
        spec.path_in(silver_dir),
        spec.silver_schema,
        *filter(None, [spec.partition_by]),
        cluster_by=spec.cluster_by,
        few_partitions=spec.few_partitions,
    )


def read_silver(spark: SparkSession, silver_dir: str, spec: TableSpec) -> DataFrame:
    table = silver_table(spark, silver_dir, spec)
    table.check_published()
    return table.read()


def read_silver_or_raw(
    spark: SparkSession,
    tables_dir: str,
    spec: TableSpec,
    clean: Transform = lambda df: df,
) -> DataFrame:
    """Read the silver table if it exists, otherwise apply ``clean`` to raw ``<name>.parquet``."""
    if Location(spark, spec.path_in(tables_dir)).exists():
        return read_silver(spark, tables_dir, spec)
    return clean(read_table(spark, tables_dir, spec))


class SilverLoad:
    """Context manager that stages silver table overwrites and commits them only on success."""

    def __init__(self, spark: SparkSession, silver_dir: str):
        self._table = lambda spec: silver_table(spark, silver_dir, spec)
        self._staged: list[tuple[VersionedTable, Files]] = []

    def __enter__(self) -> SilverLoad:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            for table, files in self._staged:
                table.publish(files, table.files())

    def store(self, df: DataFrame, spec: TableSpec, arranged: bool = False) -> None:
        """Stage rows that have already been cleaned."""
        table = self._table(spec)
        self._staged.append((table, table.stage(df, arranged)))

    def store_profiled(self, raw_df: DataFrame, spec: TableSpec) -> LoadProfile:
        """Clean, repair, profile and stage ``raw_df`` in a single pass.

        All metrics are observed after the last shuffle. Spark counts each task of that stage once,
        whereas earlier stages would double-count rows recomputed after an executor is lost.
        """
        observations = cleaning_obs, summary_obs, null_obs = (
            Observation(),
            Observation(),
            Observation(),
        )
        df = self._table(spec).arrange(profiling.count_row_occurrences(raw_df))
        df = _observe(df, cleaning_obs, struct(*profiling.cleaning_measures(spec.key)))
        df = cleaning.require_key(df, spec.key).drop(profiling.ROW_COUNT_COLUMN)
        df = cleaning.parse_values(df, spec)
        df = _observe(df, summary_obs, profiling.summary_measures(spec.bounds))
        df = cleaning.nullify_out_of_bounds(df, spec)
        df = _observe(df, null_obs, profiling.null_measures(spec.columns))
        self.store(df, spec, arranged=True)
        return LoadProfile(
            *(json.loads(observation.get["json"]) for observation in observations)
        )

    def store_valid(
        self,
        raw_df: DataFrame,
        spec: TableSpec,
        rules: cleaning.Rules,
        enrich: Transform = lambda df: df,
    ) -> dict[str, int]:
        """Stage deduplicated rows that pass ``rules`` and return read, removed and kept counts."""
        n_read = total(profiling.ROW_COUNT_COLUMN)
        n_kept = count_if(cleaning.first_failed_rule(rules).isNull())
        counts = (
            n_read.alias("n_read"),
            (n_read - n_kept).alias("n_removed"),
            n_kept.alias("n_kept"),
        )
        observation = Observation()
        df = self._table(spec).arrange(profiling.count_row_occurrences(raw_df))
        df = cleaning.drop_invalid_rows(
            _observe(df, observation, struct(*counts)), rules
        )
        self.store(enrich(df), spec, arranged=True)
        return json.loads(observation.get["json"])


def load_silver(raw_df: DataFrame, spec: TableSpec, silver_dir: str) -> None:
    """Clean and repair ``raw_df``, then overwrite its silver table with the result."""
    silver_table(raw_df.sparkSession, silver_dir, spec).replace(
        cleaning.to_silver(raw_df, spec)
    )


def _observe(df: DataFrame, observation: Observation, measures: Column) -> DataFrame:
    measures_json = to_json(measures, {"ignoreNullFields": "false"})
    return df.observe(observation, measures_json.alias("json"))


def partition_report(silver_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows, distinct keys and rows with a null bounded column per ``partition_value``."""
    is_incomplete = array_contains(array(lit(False), *map(isnull, spec.bounds)), True)
    return silver_df.groupBy(
        col(spec.partition_by).cast("string").alias("partition_value")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct(spec.key).alias("n_keys"),
        count_if(is_incomplete).alias("n_incomplete"),
    )
