"""Film ETL job: load rating and film files into silver tables and build three gold summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, year

from macadam.films import analyses
from macadam.films.tables import MOVIES, RATINGS, get_rating_rules
from macadam.operators.aggregates import union_with_label
from macadam.operators.joins import lookup_join
from macadam.plans import gold, silver
from macadam.sources.delimited import CsvFormat, CsvFormats, read_raw_table


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    csv_format: CsvFormats = CsvFormat(),
) -> gold.JobResult:
    """Rebuild ``silver``, ``gold`` and ``report.json`` from ``ratings`` and ``movies`` files."""
    silver_dir = f"{output_dir}/silver"
    report = gold.publish_report(
        spark, load(spark, input_dir, silver_dir, csv_format), output_dir
    )
    return gold.JobResult(summarise(spark, silver_dir, f"{output_dir}/gold"), report)


def load(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str,
    csv_format: CsvFormats = CsvFormat(),
) -> dict[str, int]:
    """Overwrite the silver film and rating tables and return row counts for the ratings.

    Ratings are enriched with film details. Unmatched ratings are kept with null title and genres.
    """
    ratings, movies = (
        read_raw_table(spark, input_dir, spec, csv_format) for spec in (RATINGS, MOVIES)
    )

    def enrich_ratings(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("rating_year", year("rated_at")), movies, ["movieid"]
        )

    with silver.SilverLoad(spark, silver_dir) as silver_load:
        silver_load.store(movies, MOVIES)
        return silver_load.store_valid(
            ratings, RATINGS, get_rating_rules(), enrich_ratings
        )


def summarise(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> dict[str, DataFrame]:
    """Publish top-rated films, genre popularity and per-genre rankings from the silver tables."""
    ratings, movies = (
        silver.read_silver(spark, silver_dir, spec) for spec in (RATINGS, MOVIES)
    )
    summaries = {
        "top_rated": (analyses.get_top_rated_films(ratings, movies), ["position"]),
        "genre": (
            analyses.compute_genre_popularity(ratings, movies),
            [desc("n_votes"), "genre"],
        ),
        "genre_ranking": (
            analyses.rank_films_by_genre(ratings, movies),
            ["genre", "rank", "movieid"],
        ),
    }
    return gold.publish_summaries(spark, summaries, gold_dir)


def combined(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summaries into one DataFrame, labelled by the ``analysis`` column."""
    rank = coalesce("rank", "position").alias("rank")
    return union_with_label(summaries, "analysis").select(
        "analysis", "genre", "movieid", "title", "n_votes", "mean_rating", rank
    )
