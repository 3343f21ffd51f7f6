"""Injury severity and fatality analyses by accident conditions. All functions take silver tables.

Each person matches every accident row with the same ``num_acc``. Both sides are pre-aggregated per
accident and their counts multiplied after the join, so a skewed join key, such as a placeholder
accident number covering much of either table, costs no more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from macadam.accidents.tables import (
    KILLED,
    PERSON_KEY,
    SEVERITIES,
    UPDATE_ORDER,
    VEHICLE_KEY,
    AccidentTables,
    age_band,
    is_killed,
)
from macadam.functions.numbers import percent, rounded_percent, total, wilson_interval
from macadam.operators.aggregates import (
    count_by,
    crosstab_counts,
    latest_per_key,
    sum_by,
)
from macadam.operators.cleaning import require_key

ACCIDENT_FACTORS = ("lum", "agg", "col")
PERSON_FACTORS = ("catu", "sexe", "secu1")
CASUALTY_COLUMNS = ("n_people", "n_killed")


def toll_per_accident(usagers: DataFrame, *columns: str) -> DataFrame:
    """Compute ``n_people`` and ``n_killed``, grouped by accident and the person ``columns``."""
    return usagers.groupBy("num_acc", *columns).agg(
        count("*").alias("n_people"), count_if(is_killed()).alias("n_killed")
    )


def find_fatal_accidents(usagers: DataFrame) -> DataFrame:
    """Return distinct fatal accident IDs with ``fatal`` set to true. Also accepts raw rows."""
    accident_ids = usagers.filter(col("grav") == KILLED).select("num_acc").distinct()
    return accident_ids.withColumn("fatal", lit(True))


def count_accident_conditions(caract: DataFrame, *columns: str) -> DataFrame:
    """Count accident rows as ``n_rows``, grouped by accident and ``columns``."""
    return count_by(caract, ["num_acc", *columns], "n_rows")


def join_casualties_to_conditions(
    casualties: DataFrame, conditions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``toll_per_accident`` to ``count_accident_conditions``, weighting by ``n_rows``."""
    return weight_by_row_count(casualties.join(conditions, "num_acc", how))


def weight_by_row_count(joined: DataFrame) -> DataFrame:
    """Multiply the casualty counts by the joined conditions' ``n_rows``, then drop that column."""
    return joined.withColumns(
        {name: col(name) * col("n_rows") for name in CASUALTY_COLUMNS}
    ).drop("n_rows")


def count_casualties_by(
    caract: DataFrame, usagers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_people`` and ``n_killed``, grouped by the accident columns in ``by``."""
    return sum_by(
        join_casualties_to_conditions(
            toll_per_accident(usagers), count_accident_conditions(caract, *by)
        ),
        by,
        *CASUALTY_COLUMNS
    )


def compute_fatality_rate(
    caract: DataFrame, usagers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the person count and percentage killed, grouped by the accident columns in ``by``."""
    return count_casualties_by(caract, usagers, by).select(
        *by, "n_people", rounded_percent("n_killed", "n_people").alias("pct_killed")
    )


def compute_fatality_rate_by_weather(
    caract: DataFrame, usagers: DataFrame
) -> DataFrame:
    """Compute the fatality rate per weather code, sorted by descending rate."""
    rates = compute_fatality_rate(caract, usagers, ["atm"])
    return rates.orderBy(desc("pct_killed"), asc_nulls_last("atm"))


def compute_fatality_rate_intervals(
    caract: DataFrame, usagers: DataFrame, by: Sequence[str], z: float = 1.96
) -> DataFrame:
    """Compute fatality rates with Wilson confidence intervals (95% by default).

    Small groups can rank highest by chance, so ``verdict`` is "higher" or "lower" only if the whole
    interval is above or below the overall rate, and "unclear" otherwise. People are assumed to be
    independent, so intervals are slightly too narrow when several share an accident.
    """
    casualties = count_casualties_by(caract, usagers, by)
    overall_rate = casualties.agg(
        percent(F.sum("n_killed"), F.sum("n_people"))
    ).scalar()
    lower_bound, upper_bound = wilson_interval("n_killed", "n_people", z)
    rate = percent("n_killed", "n_people")
    significance = (
        when(least(lower_bound, rate) > overall_rate, "higher")
        .when(greatest(upper_bound, rate) < overall_rate, "lower")
        .otherwise("unclear")
    )
    return casualties.withColumns(
        {
            "pct_killed": rate,
            "pct_low": lower_bound,
            "pct_high": upper_bound,
            "verdict": significance,
        }
    )


def compute_fatality_rate_by_speed_limit(
    lieux: DataFrame, usagers: DataFrame
) -> DataFrame:
    """Compute fatality rates by person category and the accident's maximum speed limit."""
    speed_limits = lieux.groupBy("num_acc").agg(F.max("vma").alias("vma"))
    joined = toll_per_accident(usagers, "catu").join(speed_limits, "num_acc")
    casualties = sum_by(joined, ["vma", "catu"], *CASUALTY_COLUMNS)
    return casualties.withColumn("pct_killed", percent("n_killed", "n_people"))


def compute_fatality_rate_by_factor(caract: DataFrame, usagers: DataFrame) -> DataFrame:
    """Compute the fatality rate per code of each of ``ACCIDENT_FACTORS`` and ``PERSON_FACTORS``.

    These are lighting, area type, collision type, person category, sex and safety equipment.
    """
    joined = join_casualties_to_conditions(
        toll_per_accident(usagers, *PERSON_FACTORS),
        count_accident_conditions(caract, *ACCIDENT_FACTORS),
    )
    unpivoted = joined.unpivot(
        list(CASUALTY_COLUMNS), [*ACCIDENT_FACTORS, *PERSON_FACTORS], "factor", "code"
    )
    casualties = sum_by(unpivoted, ["factor", "code"], *CASUALTY_COLUMNS)
    return casualties.withColumn("pct_killed", percent("n_killed", "n_people"))


def count_casualties_by_age_and_category(
    caract: DataFrame, usagers: DataFrame, band_years: int = 10
) -> DataFrame:
    """Count people and fatalities by age band and person category."""
    casualties = toll_per_accident(usagers, "an_nais", "catu")
    joined = join_casualties_to_conditions(
        casualties, count_accident_conditions(caract, "an")
    )
    return sum_by(
        joined, [age_band(band_years).alias("age_band"), "catu"], *CASUALTY_COLUMNS
    )


def build_severity_crosstab(silver: AccidentTables) -> DataFrame:
    """Cross-tabulate injury severity by area type, road category and vehicle category.

    If an accident or vehicle has multiple codes, the minimum is used so each person counts once.
    """
    count_aggs = [*crosstab_counts("grav", SEVERITIES), count("*").alias("n_people")]
    occupant_counts = silver.usagers.groupBy(*VEHICLE_KEY).agg(*count_aggs)
    count_columns = occupant_counts.columns[len(VEHICLE_KEY) :]

    def get_min_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.min(column).alias(column))

    vehicles = occupant_counts.join(
        get_min_per_key(silver.vehicules, VEHICLE_KEY, "catv"), [*VEHICLE_KEY], "left"
    )
    enriched = (
        sum_by(vehicles, ["num_acc", "catv"], *count_columns)
        .join(get_min_per_key(silver.caract, ["num_acc"], "agg"), "num_acc")
        .join(get_min_per_key(silver.lieux, ["num_acc"], "catr"), "num_acc", "left")
    )
    return sum_by(enriched, ["agg", "catr", "catv"], *count_columns)


def build_severity_revision_matrix(usagers: DataFrame, updates: DataFrame) -> DataFrame:
    """Count existing people by injury severity before and after their latest correction."""
    corrections = require_key(updates, *PERSON_KEY).select(
        *PERSON_KEY, *UPDATE_ORDER, "grav"
    )
    latest_corrections = latest_per_key(corrections, PERSON_KEY, UPDATE_ORDER)
    person_counts = count_by(usagers, [*PERSON_KEY, col("grav").alias("grav_before")])

    is_updated = isnotnull("update_id")
    severity_after = when(is_updated, col("grav")).otherwise(col("grav_before"))
    return (
        person_counts.join(latest_corrections, [*PERSON_KEY], "left")
        .groupBy("grav_before", severity_after.alias("grav_after"))
        .agg(
            total("n").alias("n_people"),
            total(when(is_updated, col("n"))).alias("n_updated"),
        )
    )
