"""Table specs for ratings and films, and rating validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from macadam.functions.text import split_distinct
from macadam.operators.cleaning import Rules, drop_duplicate_rows, drop_invalid_rows
from macadam.spec import Bounds, TableSpec, parse_schema

RATINGS = TableSpec(
    name="ratings",
    schema=parse_schema(
        "userid bigint, movieid bigint, rating double, rated_at timestamp_ntz"
    ),
    partition_by="rating_year",
    few_partitions=True,
    silver_columns=parse_schema("rating_year int, title string, genres string"),
)
MOVIES = TableSpec(
    name="movies",
    schema=parse_schema("movieid bigint, title string, genres string"),
    key="movieid",
)

ALLOWED_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]
RATING_SCALE = Bounds(min(ALLOWED_RATINGS), max(ALLOWED_RATINGS))


def get_rating_rules() -> Rules:
    return {"off_scale": col("rating").isin(ALLOWED_RATINGS)}


def valid_votes(raw: DataFrame) -> DataFrame:
    """Drop ratings that are not on the half-star scale and deduplicate the rest."""
    return drop_duplicate_rows(drop_invalid_rows(raw, get_rating_rules()))


def parse_genres() -> Column:
    """Split the pipe-delimited ``genres`` column into an array of distinct, trimmed values."""
    return split_distinct("genres", "|")
