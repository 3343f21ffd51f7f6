"""Rankings, audience estimates and trends computed from valid ratings.

Where possible, ratings are aggregated per film before joining the film table, so popular films do
not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from macadam.films.tables import parse_genres
from macadam.functions import ColumnOrName
from macadam.functions.dates import month_index, month_start
from macadam.functions.numbers import percent
from macadam.operators.aggregates import grand_total
from macadam.operators.joins import lookup_join
from macadam.operators.profiling import SKETCH_BITS
from macadam.operators.ranking import top_n, top_ranked
from macadam.operators.timeseries import rolling_total

# Below this sample size, a film's mean rating is too noisy to be meaningful.
MIN_VOTES = 10


def _aggregate_ratings(ratings: DataFrame, group_col: ColumnOrName) -> DataFrame:
    return ratings.groupBy(group_col).agg(
        count("*").alias("n_votes"), F.sum("rating").alias("stars")
    )


def _mean_rating() -> Column:
    return (col("stars") / col("n_votes")).alias("mean_rating")


def compute_film_ratings(
    ratings: DataFrame, movies: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return ``movies`` rated at least ``min_votes`` times, with ``n_votes`` and ``mean_rating``."""
    eligible_totals = _aggregate_ratings(ratings, "movieid").filter(
        col("n_votes") >= min_votes
    )
    return movies.join(
        eligible_totals.select("movieid", "n_votes", _mean_rating()), "movieid"
    )


def get_top_rated_films(
    ratings: DataFrame, movies: DataFrame, n: int = 20, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the ``n`` highest-rated films with at least ``min_votes`` ratings."""
    film_ratings = compute_film_ratings(ratings, movies, min_votes).drop("genres")
    return top_n(film_ratings, [desc("mean_rating"), "movieid"], n)


def rank_films_by_genre(
    ratings: DataFrame, movies: DataFrame, max_rank: int = 5, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the highest-rated films per genre. A film is ranked in each of its genres."""
    film_genres = compute_film_ratings(ratings, movies, min_votes).select(
        explode(parse_genres()).alias("genre"),
        "movieid",
        "title",
        "n_votes",
        "mean_rating",
    )
    return top_ranked(film_genres, "mean_rating", ["genre"], max_rank)


def compute_genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's rating count, film count, mean rating and share of all ratings.

    Films without a genre are grouped under null.
    """
    film_totals = _aggregate_ratings(ratings, "movieid")
    enriched = film_totals.join(movies, "movieid", "left")
    film_genres = enriched.withColumn("genre", explode_outer(parse_genres()))
    genre_totals = film_genres.groupBy("genre").agg(
        F.sum("n_votes").alias("n_votes"),
        count("*").alias("n_movies"),
        F.sum("stars").alias("stars"),
    )
    share = percent("n_votes", grand_total(film_totals, "n_votes")).alias(
        "pct_of_votes"
    )
    return genre_totals.select("genre", "n_votes", "n_movies", _mean_rating(), share)


def summarize_user_activity(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean rating, time range and share of all ratings."""
    user_stats = ratings.groupBy("userid").agg(
        count("*").alias("n_votes"),
        avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    return user_stats.withColumn(
        "pct_of_votes", percent("n_votes", ratings.agg(count("*")).scalar())
    )


def compute_monthly_trend(ratings: DataFrame, months: int = 12) -> DataFrame:
    """Compute the monthly mean rating and the mean of all ratings in the trailing ``months``."""
    monthly_totals = _aggregate_ratings(ratings, month_start("rated_at").alias("month"))
    rolling_sum, rolling_count = (
        rolling_total(name, month_index("month"), months)
        for name in ("stars", "n_votes")
    )
    rolling_mean = (rolling_sum / rolling_count).alias(f"mean_{months}m")
    return monthly_totals.select("month", "n_votes", _mean_rating(), rolling_mean)


def estimate_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and approximate distinct users per genre and year.

    A null year marks the all-years rollup. It merges the yearly HyperLogLog sketches, so the
    ratings are scanned only once.
    """
    film_genres = movies.select("movieid", parse_genres().alias("genres"))
    genre_ratings = lookup_join(ratings, film_genres, ["movieid"], "inner").select(
        explode("genres").alias("genre"),
        year("rated_at").alias("rating_year"),
        "userid",
    )
    yearly_sketches = genre_ratings.groupBy("genre", "rating_year").agg(
        count("*").alias("n_votes"),
        hll_sketch_agg("userid", SKETCH_BITS).alias("users"),
    )
    return yearly_sketches.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(
        F.sum("n_votes").alias("n_votes"),
        hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
    )
