"""Film queries that run on a directory of silver or raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macadam.films import analyses, recommendations
from macadam.films.tables import MOVIES, RATINGS, valid_votes
from macadam.plans.silver import read_silver_or_raw

HOLDOUT_START = date(2024, 1, 1)


def _read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_silver_or_raw(spark, tables_dir, RATINGS, valid_votes).select(
        *RATINGS.columns
    )


def _read_undated_ratings_and_films(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ratings and films, pruning ``rated_at`` from raw ratings.

    Rows with the same user and film are exact duplicates, so deduplication needs no timestamp.
    """
    ratings = read_silver_or_raw(
        spark, tables_dir, RATINGS, lambda raw: valid_votes(raw.drop("rated_at"))
    )
    return ratings, read_silver_or_raw(spark, tables_dir, MOVIES)


def movies_top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the highest-rated films that meet the minimum rating count."""
    return analyses.get_top_rated_films(
        *_read_undated_ratings_and_films(spark, tables_dir)
    )


def movie_ranking_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank films by mean rating within each genre."""
    return analyses.rank_films_by_genre(
        *_read_undated_ratings_and_films(spark, tables_dir)
    )


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each genre's rating count, mean rating and share of all ratings."""
    return analyses.compute_genre_popularity(
        *_read_undated_ratings_and_films(spark, tables_dir)
    )


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating, time range and share of all ratings."""
    return analyses.summarize_user_activity(_read_ratings(spark, tables_dir))


def rating_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean rating per month and over the trailing 12 months."""
    return analyses.compute_monthly_trend(_read_ratings(spark, tables_dir))


def approx_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    movies = read_silver_or_raw(spark, tables_dir, MOVIES)
    return analyses.estimate_genre_audience(_read_ratings(spark, tables_dir), movies)


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten unseen films per user with collaborative filtering."""
    return recommendations.recommend_films(
        *_read_undated_ratings_and_films(spark, tables_dir)
    )


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten most similar films for each film, based on users who liked both."""
    return recommendations.find_similar_films(
        *_read_undated_ratings_and_films(spark, tables_dir)
    )


def rating_prediction_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict ratings in the holdout period with a model trained on earlier ratings."""
    return recommendations.predict_holdout_ratings(
        _read_ratings(spark, tables_dir), HOLDOUT_START
    )
