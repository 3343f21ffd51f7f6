"""Individual steps of the accident pipeline, each run in isolation on a full table.

Use these to validate a single rule against a new batch of data. Like the analyses, each takes a
Spark session and a directory of typed but uncleaned Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from macadam.accidents import quality, severity
from macadam.accidents.tables import (
    CARACT,
    KILLED,
    LIEUX,
    USAGERS,
    VEHICULES,
    AccidentTables,
    accident_date,
)
from macadam.functions.dates import hour_of_day, weekday_label
from macadam.functions.numbers import indicator, rounded_percent
from macadam.operators import aggregates, cleaning, ranking
from macadam.operators.joins import HotKeys, skew_join
from macadam.sources import parquet
from macadam.sources.scratch import create_scratch_dir
from macadam.sources.versioned import VersionedTable
from macadam.spec import TableSpec


def _read_clean_table(
    spark: SparkSession, tables_dir: str, spec: TableSpec
) -> DataFrame:
    return cleaning.clean_rows(parquet.read_table(spark, tables_dir, spec), spec)


def _read_with_recorded_values(
    spark: SparkSession, tables_dir: str, spec: TableSpec
) -> DataFrame:
    """Read the key and bounded columns, preserving each raw value as ``<name>_recorded``."""
    recorded_columns = (col(name).alias(f"{name}_recorded") for name in spec.bounds)
    return _read_clean_table(spark, tables_dir, spec).select(
        spec.key, *recorded_columns, *spec.bounds
    )


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the duplicate rows in each table."""
    raw_tables = AccidentTables.build(
        lambda spec: parquet.read_table(spark, tables_dir, spec)
    )
    return quality.audit_cleaning(raw_tables).select("table_name", "n_duplicates")


def distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the person table with exact duplicates removed."""
    return cleaning.drop_duplicate_rows(parquet.read_table(spark, tables_dir, USAGERS))


def keyed_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the vehicles with a non-null accident key."""
    return cleaning.require_key(
        parquet.read_table(spark, tables_dir, VEHICULES), VEHICULES.key
    )


def parsed_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each accident's raw coordinates and their parsed numeric values."""
    return cleaning.parse_values(
        _read_with_recorded_values(spark, tables_dir, CARACT), CARACT
    )


def bounded_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each accident's raw coordinates and their range-checked silver values."""
    return cleaning.repair_values(
        _read_with_recorded_values(spark, tables_dir, CARACT), CARACT
    )


def bounded_birth_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each person's raw birth year and its range-checked silver value."""
    return cleaning.repair_values(
        _read_with_recorded_values(spark, tables_dir, USAGERS), USAGERS
    )


def bounded_speed_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each location's raw speed limit and its range-checked silver value."""
    return cleaning.repair_values(
        _read_with_recorded_values(spark, tables_dir, LIEUX), LIEUX
    )


def vehicles_stored_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw vehicles to a Parquet table partitioned by category and read them back."""
    path = VEHICULES.path_in(create_scratch_dir(spark, "partitioned"))
    table = VersionedTable(spark, path, VEHICULES.schema, VEHICULES.partition_by)
    table.replace(parquet.read_table(spark, tables_dir, VEHICULES))
    return table.read()


def accident_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the hour from each accident's time."""
    hour = hour_of_day("hrmn").alias("hour")
    return _read_clean_table(spark, tables_dir, CARACT).select("num_acc", "hrmn", hour)


def accident_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each accident's date from its year, month and day."""
    date = accident_date().alias("accident_date")
    return _read_clean_table(spark, tables_dir, CARACT).select(
        "num_acc", "an", "mois", "jour", date
    )


def accident_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the day of the week for each accident."""
    weekday = weekday_label("accident_date").alias("weekday")
    return accident_dates(spark, tables_dir).select("num_acc", "accident_date", weekday)


def accident_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each accident's ID, department, commune, date and hour."""
    time_columns = (
        accident_date().alias("accident_date"),
        hour_of_day("hrmn").alias("hour"),
    )
    return _read_clean_table(spark, tables_dir, CARACT).select(
        "num_acc", "dep", "com", *time_columns
    )


def accidents_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort ``accident_outlines`` by descending date and hour, with null dates last."""
    accidents = accident_outlines(spark, tables_dir)
    return accidents.orderBy(
        desc("accident_date"), desc("hour"), "num_acc", "dep", "com"
    )


def death_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each person with 1 if killed and 0 otherwise, including when severity is unknown."""
    killed_flag = indicator(col("grav") == KILLED).alias("killed")
    return _read_clean_table(spark, tables_dir, USAGERS).select(
        "num_acc", "id_usager", "grav", killed_flag
    )


def people_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each person to their accident's weather codes, with the accident row count per code."""
    hot_keys = HotKeys.find(parquet.read_table(spark, tables_dir, USAGERS), ["num_acc"])
    people = _read_clean_table(spark, tables_dir, USAGERS).select(
        "num_acc", "id_usager", "grav"
    )
    weather = severity.count_accident_conditions(
        _read_clean_table(spark, tables_dir, CARACT), "atm"
    )
    return skew_join(people, weather, ["num_acc"], hot=hot_keys)


def accidents_by_department_and_light(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Count accidents by department and lighting condition."""
    return aggregates.count_by(
        _read_clean_table(spark, tables_dir, CARACT), ["dep", "lum"], "n_accidents"
    )


def department_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each department's percentage of all accidents, rounded to two decimals."""
    counts = aggregates.count_by(
        _read_clean_table(spark, tables_dir, CARACT), ["dep"], "n_accidents"
    )
    share = rounded_percent(
        "n_accidents", aggregates.grand_total(counts, "n_accidents")
    )
    return counts.withColumn("pct_of_accidents", share)


def fatality_rate_by_person_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the percentage killed in each road user category."""
    people = _read_clean_table(spark, tables_dir, USAGERS)
    return aggregates.rate_by(
        people, ["catu"], col("grav") == KILLED, "n_people", "pct_killed"
    )


def vehicle_category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank vehicle categories by the number of vehicles involved in accidents."""
    counts = aggregates.count_by(
        _read_clean_table(spark, tables_dir, VEHICULES), ["catv"], "n_vehicles"
    )
    return ranking.with_rank(counts, "n_vehicles")


def largest_accidents(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` accidents by person count; useful for spotting placeholder IDs."""
    casualties = severity.toll_per_accident(
        _read_clean_table(spark, tables_dir, USAGERS)
    )
    return ranking.top_n(casualties, [desc("n_people"), "num_acc"], n)
