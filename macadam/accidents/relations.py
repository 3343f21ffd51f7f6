"""Joins and aggregations across the accident, location, vehicle and person tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from macadam.accidents.severity import find_fatal_accidents
from macadam.accidents.tables import VEHICLE_KEY, AccidentTables, is_killed
from macadam.operators.aggregates import first_per_key, union_with_label
from macadam.operators.cleaning import require_key
from macadam.operators.joins import HotKeys, skew_join
from macadam.runtime import run_concurrently

PERSON_COLUMNS = (
    "num_acc",
    "id_usager",
    "id_vehicule",
    "catu",
    "grav",
    "sexe",
    "an_nais",
)
ACCIDENT_COLUMNS = ("an", "mois", "jour", "dep", "atm", "lum")
LOCATION_COLUMNS = ("catr", "surf", "vma")
VEHICLE_COLUMNS = ("catv", "choc")


def denormalize_people(
    silver_tables: AccidentTables, stored_people: DataFrame | None = None
) -> DataFrame:
    """Return one wide row per person with a matching accident, adding location and vehicle columns.

    To prevent join fan-out, each joined table is deduplicated to its first row per key, ordered by
    the selected columns. If the person table is cleaned on the fly, pass its source table as
    ``stored_people`` to make hot key detection cheaper.
    """
    people_df = silver_tables.usagers.select(*PERSON_COLUMNS)
    key_source_df = people_df if stored_people is None else stored_people
    hot_accident_keys, hot_vehicle_keys = run_concurrently(
        people_df.sparkSession,
        lambda join_keys: HotKeys.find(key_source_df, join_keys),
        [["num_acc"], VEHICLE_KEY],
    )

    accidents_df = first_per_key(silver_tables.caract, ["num_acc"], ACCIDENT_COLUMNS)
    locations_df = first_per_key(silver_tables.lieux, ["num_acc"], LOCATION_COLUMNS)
    vehicles_df = first_per_key(silver_tables.vehicules, VEHICLE_KEY, VEHICLE_COLUMNS)
    accident_locations_df = accidents_df.join(locations_df, "num_acc", "left")

    joined_df = skew_join(
        people_df, accident_locations_df, ["num_acc"], hot=hot_accident_keys
    )
    joined_df = skew_join(
        joined_df, vehicles_df, VEHICLE_KEY, "left", hot=hot_vehicle_keys
    )
    return joined_df.select(
        *PERSON_COLUMNS, *ACCIDENT_COLUMNS, *LOCATION_COLUMNS, *VEHICLE_COLUMNS
    )


def summarize_accidents(silver_tables: AccidentTables) -> DataFrame:
    """Return one row per accident with its location, vehicle, person and fatality counts.

    The three child tables are unioned and aggregated together to avoid join fan-out. Accident ids
    are joined to those counts and processed in the same tasks: on their own, they compress so well
    that Spark would assign many millions to a single task. Both sides scale with the number of
    accidents, so neither is broadcast.
    """
    child_dfs = {
        "location": silver_tables.lieux.select("num_acc", "vma"),
        "vehicle": silver_tables.vehicules.select("num_acc"),
        "person": silver_tables.usagers.select("num_acc", "grav"),
    }
    kind = col("kind")
    count_conditions = {
        "n_locations": kind == "location",
        "n_vehicles": kind == "vehicle",
        "n_people": kind == "person",
        "n_killed": is_killed(),
    }
    count_exprs = (
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    )
    stats_df = (
        union_with_label(child_dfs, "kind")
        .groupBy("num_acc")
        .agg(*count_exprs, F.max("vma").alias("max_vma"))
    )
    accident_ids_df = silver_tables.caract.select("num_acc").distinct()
    return accident_ids_df.join(stats_df.hint("merge"), "num_acc", "left").fillna(
        0, list(count_conditions)
    )


def count_vehicle_category_pairs(vehicules: DataFrame, usagers: DataFrame) -> DataFrame:
    """Count total and fatal accidents per vehicle category pair. Duplicate rows have no effect.

    To avoid a vehicle-level self-join, each accident is aggregated to one row per category with its
    min and max vehicle id. Two categories form a pair unless all of those ids are equal.
    """
    categories_df = (
        require_key(vehicules, *VEHICLE_KEY, "catv")
        .groupBy("num_acc", "catv")
        .agg(F.min("id_vehicule").alias("low"), F.max("id_vehicule").alias("high"))
    )
    left_df, right_df = (
        categories_df.toDF(
            "num_acc", f"catv_{suffix}", f"low_{suffix}", f"high_{suffix}"
        )
        for suffix in "ab"
    )
    has_distinct_vehicles = least("low_a", "low_b") != greatest("high_a", "high_b")
    pairs_df = left_df.join(right_df, "num_acc").filter(
        (col("catv_a") <= col("catv_b")) & has_distinct_vehicles
    )
    return (
        pairs_df.join(find_fatal_accidents(usagers), "num_acc", "left")
        .groupBy("catv_a", "catv_b")
        .agg(count("*").alias("n_accidents"), count("fatal").alias("n_fatal_accidents"))
    )
