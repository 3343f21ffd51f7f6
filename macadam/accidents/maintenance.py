"""Incremental maintenance of silver tables: partition reloads, upserts and code normalization."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from macadam.accidents.tables import CARACT, PERSON_KEY, UPDATE_ORDER, USAGERS
from macadam.operators.aggregates import latest_per_key, sum_by, union_all
from macadam.operators.cleaning import repair_values, require_key
from macadam.plans import merge
from macadam.plans.silver import silver_table
from macadam.sources.versioned import VersionedTable, partition_of
from macadam.spec import extend, parse_schema

# Maps legacy department codes to the current format: zero-padded, with letters for Corsica.
DEPARTMENT_RENAMES = {digit: f"0{digit}" for digit in "123456789"} | {
    "201": "2A",
    "202": "2B",
}

_MONTHLY_SCHEMA = extend(CARACT.silver_schema, "load_name string")

# Regular loads do not write these columns, so they read as null until a correction is merged.
_CORRECTED_PEOPLE_SPEC = replace(
    USAGERS,
    silver_columns=parse_schema(
        "status string, issued_at timestamp_ntz, update_id bigint"
    ),
)


def get_monthly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the silver accident table partitioned by year and month, with ``load_name``."""
    return VersionedTable(spark, path, _MONTHLY_SCHEMA, "an", "mois")


def overwrite_month_partitions(caract: DataFrame, path: str, load_name: str) -> None:
    """Write silver accidents, overwriting only the year/month partitions present in ``caract``."""
    table = get_monthly_table(caract.sparkSession, path)
    staged_files = table.stage(caract.withColumn("load_name", lit(load_name)))
    partitions = set(map(partition_of, staged_files))
    table.publish(
        staged_files,
        [file for file in table.files() if partition_of(file) in partitions],
    )


def reload_year(
    caract: DataFrame, path: str, year: int, load_name: str, allow_empty: bool = False
) -> None:
    """Overwrite one year of the monthly table with that year's silver accidents.

    The entire year is replaced, so months absent from the new data are deleted. Replacing an
    existing year with no rows raises ``ValueError`` unless ``allow_empty`` is set. Files from other
    years are untouched, and an interrupted load leaves the table unchanged.
    """
    table = get_monthly_table(caract.sparkSession, path)
    staged_files = table.stage(
        caract.filter(col("an") == year).withColumn("load_name", lit(load_name))
    )
    existing_files = table.files([year])
    if existing_files and not staged_files and not allow_empty:
        raise ValueError(
            f"the delivery has no accident of {year}, which would erase that year"
        )
    table.publish(staged_files, existing_files)


def summarize_month_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Return the load name, row count and distinct accident count of each month partition."""
    grouped = get_monthly_table(spark, path).read().groupBy("an", "mois", "load_name")
    return grouped.agg(
        count("*").alias("n_rows"), count_distinct("num_acc").alias("n_accidents")
    )


def normalize_department_codes(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Normalize legacy department codes and return total and recoded row counts per department."""
    table = silver_table(spark, silver_dir, CARACT)
    table.check_published()
    recoded_df = merge.rename_partitions(table, DEPARTMENT_RENAMES)
    indicator_dfs = [
        table.read().select("dep", lit(1).alias("n_rows")),
        recoded_df.select("dep", lit(1).alias("n_changed")),
    ]
    return sum_by(union_all(indicator_dfs), ["dep"], "n_rows", "n_changed")


def upsert_corrections(updates_df: DataFrame, silver_dir: str) -> DataFrame:
    """Upsert each person's latest correction into the silver person table and return all rows.

    ``status`` is ``kept``, ``updated`` or ``inserted``. Corrections are ignored if their key is
    missing or they are no newer than a previously merged correction.
    """
    table = silver_table(updates_df.sparkSession, silver_dir, _CORRECTED_PEOPLE_SPEC)
    table.check_published()
    latest_df = latest_per_key(
        require_key(updates_df, *PERSON_KEY), PERSON_KEY, UPDATE_ORDER
    )
    merge.upsert(table, repair_values(latest_df, USAGERS), PERSON_KEY, UPDATE_ORDER)
    return table.read().drop(*UPDATE_ORDER).fillna({"status": "kept"})
