"""Accident queries over a directory of raw Parquet tables or silver tables.

Each function takes a session and that directory and returns a DataFrame. Raw tables are cleaned on
read; silver tables are read as is. Audits of raw rows require raw tables. Functions that write a
table use a scratch directory; call the underlying job to choose the output path.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macadam.accidents import (
    etl,
    geography,
    maintenance,
    quality,
    relations,
    risk,
    severity,
    timeline,
)
from macadam.accidents.tables import (
    CARACT,
    LIEUX,
    NOT_RECORDED,
    SPECS,
    USAGERS,
    USAGERS_UPDATES,
    VEHICULES,
    AccidentTables,
)
from macadam.operators import cleaning, profiling
from macadam.operators.joins import HotKeys
from macadam.plans.silver import load_silver, read_silver_or_raw, silver_table
from macadam.sources.parquet import read_table
from macadam.sources.scratch import materialize, create_scratch_dir
from macadam.sources.versioned import partition_of
from macadam.spec import TableSpec

log = logging.getLogger(__name__)

LATEST_YEAR = 2024


def _read_raw_tables(spark: SparkSession, tables_dir: str) -> AccidentTables:
    return AccidentTables.build(lambda spec: read_table(spark, tables_dir, spec))


def _read_all_silver_tables(spark: SparkSession, tables_dir: str) -> AccidentTables:
    return AccidentTables(*_read_silver_tables(spark, tables_dir, *SPECS))


def _read_silver_tables(
    spark: SparkSession, tables_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [
        read_silver_or_raw(
            spark, tables_dir, spec, partial(cleaning.to_silver, spec=spec)
        )
        for spec in specs
    ]


def _read_accident_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read accidents with range-checked coordinates, for analyses unaffected by duplicates."""
    return read_silver_or_raw(
        spark, tables_dir, CARACT, partial(cleaning.repair_values, spec=CARACT)
    )


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw rows in each accident table."""
    return quality.count_rows(_read_raw_tables(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count input rows, duplicates and rows dropped by cleaning for each accident table."""
    return quality.audit_cleaning(_read_raw_tables(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls in every column of the accident tables after cleaning."""
    return quality.profile_nulls(_read_raw_tables(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize coordinates, birth years and speed limits before range checks."""
    return quality.summarize_numeric_columns(_read_raw_tables(spark, tables_dir))


def outlier_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values that each range check sets to null, by reason."""
    return quality.audit_outliers(_read_raw_tables(spark, tables_dir))


def orphan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the orphan rows that inner joins between the accident tables would drop."""
    return quality.audit_orphans(_read_raw_tables(spark, tables_dir))


def key_conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate accident, vehicle and person keys with conflicting values."""
    return quality.find_key_conflicts(_read_raw_tables(spark, tables_dir))


def code_frequency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count and share of every code in the main category columns."""
    return quality.profile_code_frequencies(_read_raw_tables(spark, tables_dir))


def code_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure year-over-year drift in the code distribution of each accident category column."""
    category_columns = quality.CATEGORY_COLUMNS[CARACT.name]
    return profiling.code_drift(
        *_read_silver_tables(spark, tables_dir, CARACT), category_columns, "an"
    )


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return quality.profile_approx_distinct(_read_raw_tables(spark, tables_dir))


def approx_quantile_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of coordinates, birth years and speed limits."""
    return quality.profile_approx_quantiles(_read_raw_tables(spark, tables_dir))


def group_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cleaned accidents and their distinct department and lighting groups."""
    return profiling.group_cardinality(
        *_read_silver_tables(spark, tables_dir, CARACT), ["dep", "lum"]
    )


def handle_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop people missing a category or severity, and fill other nulls with ``NOT_RECORDED``."""
    numeric_defaults = dict.fromkeys(["sexe", "trajet", "secu1"], NOT_RECORDED)
    defaults = {**numeric_defaults, "actp": str(NOT_RECORDED)}
    required_columns = ["catu", "grav"]
    people_df = cleaning.handle_missing(
        *_read_silver_tables(spark, tables_dir, USAGERS), required_columns, defaults
    )
    return people_df.select(
        "num_acc", "id_usager", *required_columns, *defaults, "n_filled"
    )


def fatality_rate_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the number of people involved and the fatality rate per weather code."""
    return severity.compute_fatality_rate_by_weather(
        *_read_silver_tables(spark, tables_dir, CARACT, USAGERS)
    )


def fatality_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag weather codes whose fatality rate is significantly above or below average."""
    return severity.compute_fatality_rate_intervals(
        *_read_silver_tables(spark, tables_dir, CARACT, USAGERS), ["atm"]
    )


def fatality_rate_by_speed_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fatality rate by speed limit and person category."""
    return severity.compute_fatality_rate_by_speed_limit(
        *_read_silver_tables(spark, tables_dir, LIEUX, USAGERS)
    )


def fatality_rate_by_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute fatality rates by lighting, area, collision, person category, sex and equipment."""
    return severity.compute_fatality_rate_by_factor(
        *_read_silver_tables(spark, tables_dir, CARACT, USAGERS)
    )


def person_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count people involved and fatalities by ten-year age band and person category."""
    return severity.count_casualties_by_age_and_category(
        *_read_silver_tables(spark, tables_dir, CARACT, USAGERS)
    )


def severity_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate injury severity against area type, road category and vehicle category."""
    return severity.build_severity_crosstab(_read_all_silver_tables(spark, tables_dir))


def severity_revision_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the transition matrix from original to corrected injury severity."""
    updates_df = read_table(spark, tables_dir, USAGERS_UPDATES)
    return severity.build_severity_revision_matrix(
        *_read_silver_tables(spark, tables_dir, USAGERS), updates_df
    )


def four_table_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one denormalized row per person, with their accident, road location and vehicle."""
    people_df = read_silver_or_raw(spark, tables_dir, USAGERS)
    return relations.denormalize_people(
        _read_all_silver_tables(spark, tables_dir), stored_people=people_df
    )


def accident_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count locations, vehicles, people and fatalities per accident."""
    return relations.summarize_accidents(_read_all_silver_tables(spark, tables_dir))


def vehicle_category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total and fatal accidents for each pair of co-occurring vehicle categories."""
    vehicules, usagers = (
        read_silver_or_raw(spark, tables_dir, spec) for spec in (VEHICULES, USAGERS)
    )
    return relations.count_vehicle_category_pairs(vehicules, usagers)


def accidents_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accidents by weekday and hour, sorted by descending count."""
    return timeline.count_accidents_by_weekday_hour(
        *_read_silver_tables(spark, tables_dir, CARACT)
    )


def accident_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily running totals of accidents per department, overall and year to date."""
    return timeline.compute_running_totals(
        *_read_silver_tables(spark, tables_dir, CARACT)
    )


def accident_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the trailing 7-day moving average of daily accident counts per department."""
    return timeline.compute_moving_average(
        *_read_silver_tables(spark, tables_dir, CARACT)
    )


def accident_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare monthly accident and fatality counts month over month and year over year."""
    return timeline.compute_monthly_trend(
        *_read_silver_tables(spark, tables_dir, CARACT, USAGERS)
    )


def department_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all departments by accident count."""
    return geography.department_ranking(*_read_silver_tables(spark, tables_dir, CARACT))


def commune_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each department's top communes by accident count."""
    return geography.rank_communes(*_read_silver_tables(spark, tables_dir, CARACT))


def misplaced_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accidents whose coordinates are within bounds but far from their department."""
    (caract,) = _read_silver_tables(spark, tables_dir, CARACT)
    coordinates_df = materialize(
        caract.select(*geography.LOCATION_COLUMNS), "positions"
    )
    return geography.find_location_outliers(coordinates_df)


def accident_hotspot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 grid cells by accident count."""
    people_df = read_silver_or_raw(spark, tables_dir, USAGERS)
    return geography.find_hotspot_cells(
        _read_accident_coordinates(spark, tables_dir), people_df
    )


def accident_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group adjacent accident-prone grid cells into hotspot clusters."""
    return geography.find_hotspot_clusters(
        _read_accident_coordinates(spark, tables_dir)
    )


def fatality_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on earlier years and predict each person's fatality probability in the latest year."""
    hot_accident_keys = HotKeys.find(
        read_silver_or_raw(spark, tables_dir, USAGERS), ["num_acc"]
    )
    examples_df = risk.build_risk_examples(
        *_read_silver_tables(spark, tables_dir, CARACT, USAGERS), hot_accident_keys
    )
    return risk.train_and_score(examples_df, LATEST_YEAR)


def fatality_risk_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare predicted and observed fatalities per risk band for the latest year."""
    return risk.compute_calibration(fatality_risk_model(spark, tables_dir))


def gold_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three gold summaries as Parquet and CSV and return the top 20 rows of each."""
    caract, usagers = (
        cleaning.to_silver(
            cleaning.nullify_empty_strings(read_table(spark, tables_dir, spec)), spec
        )
        for spec in (CARACT, USAGERS)
    )
    return etl.preview_summaries(
        etl.write_gold_tables(caract, usagers, create_scratch_dir(spark, "gold"))
    )


def silver_scan_pruned(
    spark: SparkSession,
    tables_dir: str,
    departments: tuple[str, ...] = ("01", "2A", "75"),
) -> DataFrame:
    """Write the silver accident table, then read back ``departments`` with partition pruning.

    The scanned partitions are listed under ``partitions_read`` in the ``dep`` column's metadata.
    """
    silver_dir = create_scratch_dir(spark, "silver")
    load_silver(read_table(spark, tables_dir, CARACT), CARACT, silver_dir)
    table = silver_table(spark, silver_dir, CARACT)
    files = table.files(departments)
    partitions = sorted(set(map(partition_of, files)))
    log.info("reading the partitions %s", partitions)
    pruned_df = table.read_files(files).withMetadata(
        "dep", {"partitions_read": partitions}
    )
    return pruned_df.select(
        "num_acc", "dep", "com", "an", "mois", "jour", "hrmn", "atm"
    )


def silver_year_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the monthly silver table, load the latest year twice, and summarize partitions."""
    path = CARACT.path_in(create_scratch_dir(spark, "monthly"))
    (caract,) = _read_silver_tables(spark, tables_dir, CARACT)
    maintenance.overwrite_month_partitions(
        caract.filter(~col("an").eqNullSafe(LATEST_YEAR)), path, "history"
    )
    maintenance.reload_year(caract, path, LATEST_YEAR, "current")
    maintenance.reload_year(caract, path, LATEST_YEAR, "current")
    return maintenance.summarize_month_partitions(spark, path)


def silver_department_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize legacy department codes in the silver table and count rows per department."""
    silver_dir = create_scratch_dir(spark, "silver")
    load_silver(
        cleaning.nullify_empty_strings(read_table(spark, tables_dir, CARACT)),
        CARACT,
        silver_dir,
    )
    return maintenance.normalize_department_codes(spark, silver_dir)


def usagers_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert corrected and newly reported people into the silver person table and return it."""
    silver_dir = create_scratch_dir(spark, "silver")
    load_silver(read_table(spark, tables_dir, USAGERS), USAGERS, silver_dir)
    return maintenance.upsert_corrections(
        read_table(spark, tables_dir, USAGERS_UPDATES), silver_dir
    )
