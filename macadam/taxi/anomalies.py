"""Detect fare-per-kilometre outliers within each pickup zone using Tukey's fences.

Both public functions scan their input several times, so pass a materialized table of valid trips.
"""

from pyspark.sql import DataFrame

from macadam.operators import quantiles
from macadam.operators.aggregates import count_by
from macadam.operators.joins import join_on
from macadam.taxi.tables import fare_per_km

ZONE_KEYS = ["pulocationid"]
FARE_COLUMNS = ("pickup_at", "pulocationid", "fare_amount", "trip_distance")


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips outside their zone's fences, with the exact quartiles and outlier ``side``."""
    quartiles = quantiles.exact_quantiles(
        trips, ZONE_KEYS, fare_per_km(), quantiles.QUARTILES
    )
    outliers = _filter_outliers(trips, quantiles.tukey_fences(quartiles))
    return outliers.select(*FARE_COLUMNS, "fare_per_km", "q1", "q3", "side")


def estimate_fences(trips: DataFrame) -> DataFrame:
    """Return each zone's fences from approximate quartiles, with an exact count of outliers."""
    quartiles = quantiles.approx_quantiles(
        trips, ZONE_KEYS, fare_per_km(), quantiles.QUARTILES
    )
    fences = quantiles.tukey_fences(quartiles.withColumnRenamed("n", "n_trips"))
    outlier_counts = count_by(_filter_outliers(trips, fences), ZONE_KEYS, "n_flagged")
    return join_on(fences, outlier_counts, ZONE_KEYS, "left", match_nulls=True).fillna(
        {"n_flagged": 0}
    )


def _filter_outliers(trips: DataFrame, fences: DataFrame) -> DataFrame:
    fares_df = trips.withColumn("fare_per_km", fare_per_km())
    return quantiles.find_outliers(fares_df, fences, ZONE_KEYS, "fare_per_km")
