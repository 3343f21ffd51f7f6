"""Data quality audits for the four accident tables. Each audit takes the raw tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from macadam.accidents.tables import PERSON_KEY, VEHICLE_KEY, AccidentTables
from macadam.functions.numbers import total
from macadam.operators import profiling
from macadam.operators.aggregates import union_with_label, sum_by, union_all
from macadam.operators.cleaning import clean_rows, parse_values, to_silver
from macadam.runtime import run_concurrently
from macadam.spec import TableSpec

CATEGORY_COLUMNS = {
    "caract": ("lum", "agg", "int", "atm", "col"),
    "lieux": ("catr", "circ", "prof", "plan", "surf"),
    "vehicules": ("catv", "choc", "manv", "motor"),
    "usagers": ("catu", "grav", "sexe", "trajet", "secu1"),
}
PROFILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

Profiler = Callable[[DataFrame, TableSpec], DataFrame]


def _profile_tables(tables: AccidentTables, profiler: Profiler) -> DataFrame:
    profiles = {spec.name: profiler(df, spec) for df, spec in tables.with_specs()}
    return union_with_label(profiles, "table_name")


def _profile_bounded_columns(tables: AccidentTables, profiler: Profiler) -> DataFrame:
    return union_all(
        profiler(df, spec) for df, spec in tables.with_specs() if spec.bounds
    )


def count_rows(raw_tables: AccidentTables) -> DataFrame:
    """Count the rows in each table."""
    return _profile_tables(raw_tables, lambda df, _: df.agg(count("*").alias("n_rows")))


def audit_cleaning(raw_tables: AccidentTables) -> DataFrame:
    """Count each table's input rows, duplicates, and rows dropped and retained by cleaning."""
    return _profile_tables(
        raw_tables, lambda df, spec: profiling.cleaning_audit(df, spec.key)
    )


def profile_nulls(raw_tables: AccidentTables) -> DataFrame:
    """Count nulls per column after cleaning, parsing and range checks."""
    return _profile_tables(
        raw_tables.apply(to_silver), lambda df, _: profiling.null_profile(df)
    )


def profile_code_frequencies(raw_tables: AccidentTables) -> DataFrame:
    """Return code counts and shares for the main category columns, including sentinels and null."""
    return _profile_tables(
        raw_tables.apply(clean_rows),
        lambda df, spec: profiling.code_frequencies(df, CATEGORY_COLUMNS[spec.name]),
    )


def profile_approx_distinct(raw_tables: AccidentTables) -> DataFrame:
    """Estimate each column's cardinality, to help choose partition columns and spot identifiers."""
    return _profile_tables(
        raw_tables, lambda df, _: profiling.approx_distinct_profile(df)
    )


def summarize_numeric_columns(raw_tables: AccidentTables) -> DataFrame:
    """Summarize coordinates, birth years and speed limits before range checks.

    These statistics are used to justify the configured bounds.
    """
    return _profile_bounded_columns(
        raw_tables.apply(clean_rows).apply(parse_values),
        lambda df, spec: profiling.numeric_summary(df, spec.bounds),
    )


def profile_approx_quantiles(raw_tables: AccidentTables) -> DataFrame:
    """Estimate tail and central quantiles of the bounded columns before range checks."""
    return _profile_bounded_columns(
        raw_tables.apply(clean_rows).apply(parse_values),
        lambda df, spec: profiling.approx_quantile_profile(
            df, spec.bounds, PROFILE_PERCENTS
        ),
    )


def audit_outliers(raw_tables: AccidentTables) -> DataFrame:
    """Count the values that each range check would set to null, by reason."""
    return _profile_bounded_columns(
        raw_tables.apply(clean_rows), profiling.outlier_audit
    )


def find_key_conflicts(raw_tables: AccidentTables) -> DataFrame:
    """Find duplicate accident, vehicle and person keys with conflicting values."""
    keys_by_table = {
        "caract": ("num_acc",),
        "vehicules": VEHICLE_KEY,
        "usagers": PERSON_KEY,
    }

    def audit_table(name: str) -> tuple[str, DataFrame]:
        return name, profiling.key_conflicts(
            getattr(raw_tables, name), keys_by_table[name]
        )

    return union_with_label(
        dict(
            run_concurrently(raw_tables.caract.sparkSession, audit_table, keys_by_table)
        ),
        "table_name",
    ).select(
        "table_name",
        "num_acc",
        coalesce("id_vehicule", "id_usager").alias("item_id"),
        "n_versions",
        "differing_columns",
    )


def audit_orphans(raw_tables: AccidentTables) -> DataFrame:
    """Count the cleaned rows that an inner join would drop, for each table relationship.

    To avoid seven joins, the tables are unioned and aggregated, first by vehicle and then by
    accident. Each table is scanned once, and partial aggregation collapses a hot accident key to
    one row before any shuffle by key.
    """
    cleaned_tables = raw_tables.apply(clean_rows)

    def select_with_indicator(name: str, *keys: str) -> DataFrame:
        return getattr(cleaned_tables, name).select(*keys, lit(1).alias(name))

    vehicle_indicators_df = union_all(
        [
            select_with_indicator("vehicules", *VEHICLE_KEY),
            select_with_indicator("usagers", *VEHICLE_KEY),
        ]
    )
    is_missing_vehicle = isnull("id_vehicule") | (col("vehicules") == 0)
    vehicle_counts_df = sum_by(
        vehicle_indicators_df, VEHICLE_KEY, "vehicules", "usagers"
    ).withColumn("without_vehicle", when(is_missing_vehicle, col("usagers")))
    combined_df = union_all(
        [
            vehicle_counts_df,
            select_with_indicator("caract", "num_acc"),
            select_with_indicator("lieux", "num_acc"),
        ]
    )
    accident_counts_df = sum_by(
        combined_df, ["num_acc"], *cleaned_tables._fields, "without_vehicle"
    )

    def build_orphan_stats(
        source: str, target: str, unmatched_count: Column | None = None
    ) -> Column:
        if unmatched_count is None:
            unmatched_count = when(col(target) == 0, col(source))
        return struct(
            lit(source).alias("from_table"),
            lit(target).alias("to_table"),
            total(source).alias("n_rows"),
            total(unmatched_count).alias("n_unmatched"),
            count_if(unmatched_count > 0).alias("n_unmatched_accidents"),
        )

    child_tables = ("lieux", "vehicules", "usagers")
    orphan_stats = array(
        *(build_orphan_stats(name, "caract") for name in child_tables),
        *(build_orphan_stats("caract", name) for name in child_tables),
        build_orphan_stats("usagers", "vehicules", col("without_vehicle")),
    )
    return accident_counts_df.agg(orphan_stats.alias("links")).select(inline("links"))
