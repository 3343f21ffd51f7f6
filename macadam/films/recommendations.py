"""Film recommendations and holdout evaluation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, least, lit, row_number

from macadam.films.tables import RATING_SCALE
from macadam.ml.cooccurrence import count_cooccurrences
from macadam.ml.recommender import RatingModel
from macadam.operators.aggregates import count_by
from macadam.operators.joins import lookup_join, size_in_bytes
from macadam.sources.scratch import checkpoint, materialize

MIN_POSITIVE_RATING = 4

_TO_MODEL_COLUMNS = {"userid": "user", "movieid": "item"}
_FROM_MODEL_COLUMNS = {"user": "userid", "item": "movieid"}


def recommend_films(
    ratings: DataFrame, movies: DataFrame, n: int = 10, min_votes: int = 5
) -> DataFrame:
    """Recommend the top ``n`` films that each user has not rated.

    Candidates must appear in ``movies`` and have at least ``min_votes`` ratings.
    """
    ratings = _materialize_by_user(ratings.select(*_TO_MODEL_COLUMNS, "rating"))
    titles = movies.select("movieid", "title").withColumnsRenamed(_TO_MODEL_COLUMNS)
    eligible_items = count_by(ratings, ["item"]).filter(col("n") >= min_votes)
    candidates = eligible_items.join(titles, "item", "left_semi")

    recommendations = RatingModel.fit(ratings).recommend(candidates, seen=ratings, n=n)
    with_titles = lookup_join(recommendations, titles, ["item"]).withColumnsRenamed(
        _FROM_MODEL_COLUMNS
    )
    return with_titles.select("userid", "position", "movieid", "title", "score")


def find_similar_films(
    ratings: DataFrame, movies: DataFrame, n: int = 10, min_common: int = 3
) -> DataFrame:
    """Find the ``n`` most similar films for each film in ``movies``.

    Uses the Jaccard similarity of the sets of users who rated each film four stars or higher, with
    no cap on likes per user. Pairs with fewer than ``min_common`` users in common are excluded.
    Ties are broken by ascending film ID.
    """
    likes = ratings.filter(col("rating") >= MIN_POSITIVE_RATING).select(
        *_TO_MODEL_COLUMNS
    )
    likes = materialize(likes, "likes").withColumnsRenamed(_TO_MODEL_COLUMNS)
    titles = movies.select("movieid", "title").withColumnsRenamed(_TO_MODEL_COLUMNS)
    films = count_by(likes, ["item"], "fans").filter(col("fans") >= min_common)
    films = checkpoint(films.join(titles, "item"))
    lookup_bytes = size_in_bytes(films)

    likes = lookup_join(likes, films, ["item"], "left_semi", size=lookup_bytes)
    pairs = count_cooccurrences(likes, films.count(), min_common)
    for lookup in (films, films.toDF("other", "other_fans", "similar_title")):
        pairs = lookup_join(
            pairs, lookup, lookup.columns[:1], "inner", size=lookup_bytes
        )
    similarity = col("n_common") / (col("fans") + col("other_fans") - col("n_common"))
    rank_window = Window.partitionBy("item").orderBy(similarity.desc(), "other")
    return pairs.select(
        col("item").alias("movieid"),
        "title",
        row_number().over(rank_window).alias("position"),
        col("other").alias("similar_movieid"),
        "similar_title",
        "n_common",
        similarity.alias("similarity"),
    ).filter(col("position") <= n)


def predict_holdout_ratings(ratings: DataFrame, cutoff: date) -> DataFrame:
    """Train on ratings before ``cutoff`` and add ``predicted_rating`` to those on or after it.

    Cold-start users and films, which have no rating before the cutoff, are dropped.
    """
    is_training = col("rated_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    ratings = _materialize_by_user(
        ratings.select(*_TO_MODEL_COLUMNS, "rating", is_training.alias("earlier"))
    )

    model = RatingModel.fit(ratings.filter("earlier").drop("earlier"))
    predictions = model.predict(ratings.filter(~col("earlier"))).withColumnsRenamed(
        _FROM_MODEL_COLUMNS
    )
    clipped_score = greatest(
        lit(RATING_SCALE.low), least(lit(RATING_SCALE.high), "score")
    )
    return predictions.select(
        "userid", "movieid", "rating", clipped_score.alias("predicted_rating")
    )


def _materialize_by_user(ratings: DataFrame) -> DataFrame:
    """Rename columns for the model and materialize the ratings, rebalanced by user.

    Co-locating a user's ratings lets a training step shuffle one row per user, not one per rating.
    """
    return materialize(
        ratings.withColumnsRenamed(_TO_MODEL_COLUMNS).hint("rebalance", "user"), "votes"
    )
