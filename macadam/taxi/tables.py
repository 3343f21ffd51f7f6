"""Taxi table specs and trip validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from macadam.functions.numbers import is_finite
from macadam.operators.cleaning import Rules, drop_duplicate_rows, drop_invalid_rows
from macadam.spec import TableSpec, parse_schema

TRIPS = TableSpec(
    name="taxi_trips",
    schema=parse_schema(
        "pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pulocationid bigint, "
        "dolocationid bigint, passenger_count int, trip_distance double, payment_type int, "
        "fare_amount double, tip_amount double, total_amount double, file_month string"
    ),
    partition_by="file_month",
    few_partitions=True,
)
ZONES = TableSpec(
    name="taxi_zones",
    schema=parse_schema(
        "locationid bigint, borough string, zone_name string, service_zone string"
    ),
    key="locationid",
)


def trip_rules() -> Rules:
    def is_valid_amount(column: str) -> Column:
        return (col(column) >= 0) & is_finite(column)

    return {
        "bad_time": col("dropoff_at") > col("pickup_at"),
        "bad_distance": (col("trip_distance") > 0) & is_finite("trip_distance"),
        "bad_amount": is_valid_amount("fare_amount")
        & is_valid_amount("tip_amount")
        & is_valid_amount("total_amount"),
    }


def drop_invalid_trips(raw: DataFrame) -> DataFrame:
    """Drop trips that fail any validation rule, without deduplicating."""
    return drop_invalid_rows(raw, trip_rules())


def valid_trips(raw: DataFrame) -> DataFrame:
    """Return the deduplicated trips that pass validation."""
    return drop_duplicate_rows(drop_invalid_trips(raw))


def fare_per_km() -> Column:
    return try_divide("fare_amount", "trip_distance")
