"""Streaming aggregation of taxi revenue, updated incrementally as trip files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macadam.functions.dates import hour_start, month_start
from macadam.operators.aggregates import sum_by
from macadam.sources.versioned import VersionedTable
from macadam.spec import parse_schema
from macadam.streaming import sinks
from macadam.taxi.analyses import revenue_by
from macadam.taxi.tables import drop_invalid_trips

_GROUPS = ["month", "hour_start", "borough"]
_SCHEMA = parse_schema(
    "month date, hour_start timestamp_ntz, borough string, n_trips bigint, revenue double"
)


def hourly_revenue(
    trips: DataFrame, zones: DataFrame, path: str, interval: str | None = None
) -> sinks.StreamingTable:
    """Maintain trip count and revenue per pickup hour and borough from a stream of raw trips.

    All valid trips are counted, including late arrivals and duplicates. The totals are
    partitioned by month, and each micro-batch rewrites only the pickup months it contains.
    """
    boroughs = zones.select(col("locationid").alias("pulocationid"), "borough")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        hour = hour_start("pickup_at").alias("hour_start")
        by_zone = revenue_by(drop_invalid_trips(batch), hour, "pulocationid")
        with_borough = by_zone.join(boroughs, "pulocationid", "left")
        with_month = with_borough.withColumn("month", month_start("hour_start"))
        return sum_by(with_month, _GROUPS, "n_trips", "revenue")

    table = VersionedTable(trips.sparkSession, path, _SCHEMA, "month")
    streaming_table = sinks.accumulate_totals(
        trips, table, _GROUPS, aggregate_batch, interval
    )
    return streaming_table.showing("hour_start", "borough", "n_trips", "revenue")
