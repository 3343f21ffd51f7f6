"""Taxi ETL job: load monthly trip files into silver tables and build three gold summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit

from macadam.operators.aggregates import count_by, union_with_label, sum_by, union_all
from macadam.operators.cleaning import drop_duplicate_rows, first_failed_rule
from macadam.plans import gold, silver
from macadam.spec import TableSpec
from macadam.taxi import analyses
from macadam.taxi.tables import TRIPS, ZONES, trip_rules, valid_trips


def run(spark: SparkSession, input_dir: str, output_dir: str) -> gold.JobResult:
    """Run the job on Parquet inputs, overwriting ``silver``, ``gold`` and ``report.json``.

    Input file and directory names must start with the table name, e.g. ``taxi_trips-2024-01``
    or ``taxi_zones.parquet``.
    """
    silver_dir = f"{output_dir}/silver"
    trips, zones = (
        _read(spark, [spec.files_in(input_dir)], spec) for spec in (TRIPS, ZONES)
    )
    with silver.SilverLoad(spark, silver_dir) as loader:
        loader.store(zones, ZONES)
        counts = loader.store_valid(trips, TRIPS, trip_rules())
    report = gold.publish_report(spark, counts, output_dir)
    return gold.JobResult(summarise(spark, silver_dir, f"{output_dir}/gold"), report)


def summarise(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> dict[str, DataFrame]:
    """Aggregate silver into gold: revenue by weekday and hour, top routes and tips by zone."""
    trips, zones = (
        silver.read_silver(spark, silver_dir, spec) for spec in (TRIPS, ZONES)
    )
    revenue = analyses.revenue_by_weekday_hour(trips)
    tips = analyses.zone_tip_ranking(trips, zones)
    summaries = {
        "weekday_hour": (revenue, [desc("revenue"), "weekday", "hour"]),
        "route": (analyses.top_routes(trips, zones), ["position"]),
        "zone_tip": (tips, ["rank_overall", "locationid"]),
    }
    return gold.publish_summaries(spark, summaries, gold_dir)


def combined(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summaries, labelling each row's source in the ``analysis`` column."""
    return union_with_label(summaries, "analysis").select(
        "analysis",
        "weekday",
        "hour",
        coalesce("pulocationid", "locationid").alias("pulocationid"),
        "dolocationid",
        coalesce("pickup_zone", "zone_name").alias("pickup_zone"),
        "dropoff_zone",
        "n_trips",
        "revenue",
        "mean_tip",
        coalesce("position", "rank_overall").alias("rank"),
    )


def load_silver(
    spark: SparkSession, monthly_paths: Sequence[str], silver_dir: str
) -> DataFrame:
    """Overwrite the silver table with valid trips from Parquet files, directories or globs.

    Returns row counts per ``file_month`` and ``outcome``. The outcome is ``kept``, ``duplicate``
    or the name of the first validation rule the trip fails.
    """
    raw = _read(spark, monthly_paths, TRIPS)
    table = silver.silver_table(spark, silver_dir, TRIPS)
    table.replace(valid_trips(raw))
    return _count_cleaning_outcomes(raw, table.read())


def _read(spark: SparkSession, paths: Sequence[str], spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(*paths, recursiveFileLookup=True)


def _count_cleaning_outcomes(raw: DataFrame, silver_trips: DataFrame) -> DataFrame:
    """Count rows per file month and cleaning outcome.

    Duplicate counts are derived by subtracting the other outcomes from the raw total, so only
    the few rejected rows are shuffled again.
    """
    # An empty partition value is read back as null, so normalise raw and silver months to match.
    month = coalesce("file_month", lit("")).alias("file_month")
    rejected = raw.withColumn("outcome", first_failed_rule(trip_rules())).filter(
        isnotnull("outcome")
    )
    valid = silver_trips.withColumn("outcome", lit("kept"))
    deduplicated = valid.unionByName(drop_duplicate_rows(rejected))
    counts = count_by(deduplicated, [month, "outcome"], "n_rows")

    signed_counts = [
        count_by(raw, [month], "n_rows"),
        counts.withColumn("n_rows", -col("n_rows")),
    ]
    duplicate_counts = sum_by(
        union_all(signed_counts), ["file_month"], "n_rows"
    ).filter(col("n_rows") > 0)
    return counts.unionByName(duplicate_counts.withColumn("outcome", lit("duplicate")))
