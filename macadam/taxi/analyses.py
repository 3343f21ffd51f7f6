"""Trip metrics and route, revenue and tip analyses for valid trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, hour, when

from macadam.functions import ColumnOrName
from macadam.functions.dates import (
    minutes_between,
    month_index,
    month_start,
    weekday_label,
)
from macadam.functions.numbers import percent, whole_cents
from macadam.operators.cleaning import require_key
from macadam.operators.joins import lookup_join, size_in_bytes
from macadam.operators.ranking import top_n, with_rank
from macadam.operators.timeseries import lagged_value
from macadam.taxi.tables import fare_per_km

SHORT_TRIP_THRESHOLD_KM = 2
MEDIUM_TRIP_THRESHOLD_KM = 10
ROUTE = ("pulocationid", "dolocationid")


def with_measures(trips: DataFrame) -> DataFrame:
    """Add each trip's duration, fare per kilometre, tip percentage and length class."""
    distance = col("trip_distance")
    length_class = (
        when(distance < SHORT_TRIP_THRESHOLD_KM, "short")
        .when(distance < MEDIUM_TRIP_THRESHOLD_KM, "medium")
        .otherwise("long")
    )
    return trips.withColumns(
        {
            "duration_min": minutes_between("pickup_at", "dropoff_at"),
            "fare_per_km": fare_per_km(),
            "tip_pct": percent("tip_amount", "fare_amount"),
            "length_class": length_class,
        }
    )


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone name, with nulls for unmatched zones."""
    lookup_df = zones.select("locationid", "borough", "zone_name")
    lookup_bytes = size_in_bytes(lookup_df)
    for join_key, prefix in zip(ROUTE, ("pickup", "dropoff")):
        prefixed_df = lookup_df.toDF(join_key, f"{prefix}_borough", f"{prefix}_zone")
        trips = lookup_join(trips, prefixed_df, [join_key], size=lookup_bytes)
    return trips


def top_routes(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` routes by trip count, joining zone names only after the limit."""
    routes_df = revenue_by(require_key(trips, *ROUTE), *ROUTE)
    top_df = with_zone_names(top_n(routes_df, [desc("n_trips"), *ROUTE], n), zones)
    return top_df.select(
        "position", *ROUTE, "pickup_zone", "dropoff_zone", "n_trips", "revenue"
    )


def revenue_by(trips: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate ``n_trips`` and ``revenue`` by the given columns."""
    return trips.groupBy(*group_cols).agg(*_revenue_measures())


def _revenue_measures() -> tuple[Column, Column]:
    return count("*").alias("n_trips"), F.sum("total_amount").alias("revenue")


def revenue_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup weekday and hour."""
    keys = (
        weekday_label("pickup_at").alias("weekday"),
        hour("pickup_at").alias("hour"),
    )
    return revenue_by(trips, *keys).withColumn(
        "mean_revenue", col("revenue") / col("n_trips")
    )


def monthly_trend(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup month, comparing revenue to the prior calendar month."""
    monthly_df = revenue_by(trips, month_start("pickup_at").alias("month"))
    prev_revenue = lagged_value("revenue", month_index("month"), 1)
    return monthly_df.withColumns(
        {
            "previous_revenue": prev_revenue,
            "pct_of_previous": percent("revenue", prev_revenue),
        }
    )


def zone_tip_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank the pickup zones found in ``zones`` by mean tip, overall and within each borough.

    Tips are summed in whole cents so that floating-point error cannot break ties.
    """
    tips_df = trips.groupBy(col("pulocationid").alias("locationid")).agg(
        *_revenue_measures(), (avg(whole_cents("tip_amount")) / 100).alias("mean_tip")
    )
    zone_tips_df = zones.select("locationid", "borough", "zone_name").join(
        tips_df, "locationid"
    )
    ranked_df = with_rank(zone_tips_df, "mean_tip", name="rank_overall")
    return with_rank(ranked_df, "mean_tip", ["borough"], name="rank_in_borough")
