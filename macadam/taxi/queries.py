"""Taxi queries that run on a directory of raw Parquet tables or silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macadam.plans.silver import read_silver_or_raw
from macadam.sources.scratch import materialize
from macadam.taxi import analyses, anomalies, tips
from macadam.taxi.tables import TRIPS, ZONES, valid_trips

HOLDOUT_START = date(2024, 6, 1)


def _read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_silver_or_raw(spark, tables_dir, TRIPS, valid_trips)


def _materialize_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        _read_trips(spark, tables_dir).select(*anomalies.FARE_COLUMNS), "fares"
    )


def taxi_trip_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the duration, fare per kilometre, tip percentage and length class of valid trips."""
    return analyses.with_measures(_read_trips(spark, tables_dir)).select(
        "pickup_at",
        *analyses.ROUTE,
        "duration_min",
        "fare_per_km",
        "tip_pct",
        "length_class"
    )


def taxi_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every trip, valid or not, with its pickup and drop-off boroughs and zone names."""
    trips, zones = (
        read_silver_or_raw(spark, tables_dir, spec) for spec in (TRIPS, ZONES)
    )
    trip_columns = ["pickup_at", *analyses.ROUTE, "file_month"]
    return analyses.with_zone_names(trips.select(*trip_columns), zones).select(
        *trip_columns,
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone"
    )


def taxi_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten zone-to-zone routes by trip count, with zone names."""
    zones = read_silver_or_raw(spark, tables_dir, ZONES)
    return analyses.top_routes(_read_trips(spark, tables_dir), zones).drop("revenue")


def taxi_revenue_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate trip count and revenue by pickup weekday and hour."""
    return analyses.revenue_by_weekday_hour(_read_trips(spark, tables_dir))


def taxi_zone_tip_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank pickup zones by mean tip, overall and within each borough."""
    zones = read_silver_or_raw(spark, tables_dir, ZONES)
    return analyses.zone_tip_ranking(_read_trips(spark, tables_dir), zones).drop(
        "revenue"
    )


def taxi_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly trip count and revenue, with a month-over-month revenue comparison."""
    return analyses.monthly_trend(_read_trips(spark, tables_dir))


def taxi_fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return trips whose fare per kilometre is an outlier for their pickup zone."""
    return anomalies.find_fare_outliers(_materialize_fares(spark, tables_dir))


def approx_fare_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate fare-per-kilometre outlier bounds per pickup zone from approximate quartiles."""
    return anomalies.estimate_fences(_materialize_fares(spark, tables_dir))


def taxi_tip_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear regression of tip on distance and fare, and evaluate it on the holdout set."""
    return tips.evaluate(_read_trips(spark, tables_dir), HOLDOUT_START)


def taxi_tip_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the tip for each holdout trip using a model trained on the earlier months."""
    return tips.predict_holdout(_read_trips(spark, tables_dir), HOLDOUT_START).select(
        "pickup_at", "pulocationid", *tips.FEATURES, tips.LABEL, "predicted_tip"
    )
