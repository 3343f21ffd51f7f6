"""Check that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from macadam.accidents import queries as accidents
from macadam.accidents import sql as accident_sql
from macadam.accidents.tables import SPECS
from macadam.films import queries as films
from macadam.films import sql as film_sql
from macadam.operators import profiling
from macadam.taxi import queries as taxi
from macadam.taxi import sql as taxi_sql
from tests.support import sql_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def query_values_by_group(statement, tables):
    groups = defaultdict(list)
    for group, value in sql_rows(statement, tables):
        groups[group].append(value)
    return groups


def assert_quantile(estimate, values, probability, rank_error):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, tables):
    expected = {}
    for spec in SPECS:
        (non_null_counts,) = sql_rows(
            f"SELECT count(COLUMNS(*)) FROM {spec.name}", tables
        )
        (distinct_counts,) = sql_rows(
            f"SELECT count(DISTINCT COLUMNS(*)) FROM {spec.name}", tables
        )
        for column, n_non_null, n_distinct in zip(
            spec.columns, non_null_counts, distinct_counts
        ):
            expected[spec.name, column] = (
                n_non_null,
                approx_count(n_distinct) if n_distinct else 0,
            )
    profile = accidents.approx_distinct_profile(spark, tables).collect()
    assert {row[:2]: row[2:] for row in profile} == expected


def test_approx_distinct_counts_merge_across_many_partitions(spark):
    df = spark.range(1_000_000, numPartitions=300).withColumn(
        "code", col("id") % 70_000
    )
    profile = {
        row[0]: row[1:] for row in profiling.approx_distinct_profile(df).collect()
    }
    assert profile == {
        "id": (10**6, approx_count(10**6)),
        "code": (10**6, approx_count(70_000)),
    }


def test_approx_quantiles_per_column_are_within_rank_error(spark, tables):
    statement = "SELECT column_name, value FROM bounded_values WHERE value IS NOT NULL"
    values_by_column = query_values_by_group(
        accident_sql.BOUNDED_VALUES + statement, tables
    )
    profile = accidents.approx_quantile_profile(spark, tables).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 4 * 7
    for column, percentile, n_non_null, estimate in profile:
        assert n_non_null == len(values_by_column[column])
        if n_non_null:
            assert_quantile(
                estimate, values_by_column[column], percentile / 100, rank_error=0.001
            )
        else:
            assert estimate is None


def test_approx_fare_fences_flag_iqr_outliers(spark, tables):
    fares_by_zone = query_values_by_group(
        f"{taxi_sql.VALID_TRIPS_CTE} SELECT pulocationid, fare_per_km FROM trips",
        tables,
    )
    fences = taxi.approx_fare_fences(spark, tables).collect()
    assert len(fences) == len(fares_by_zone)
    for zone, n_trips, q1, q3, lower, upper, n_outliers in fences:
        fares = fares_by_zone[zone]
        assert_quantile(q1, fares, 0.25, rank_error=0.005)
        assert_quantile(q3, fares, 0.75, rank_error=0.005)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (n_trips, n_outliers) == (
            len(fares),
            sum(not lower <= fare <= upper for fare in fares),
        )


def test_approx_genre_audience_is_within_tolerance(spark, tables):
    exact_rows = sql_rows(film_sql.EXACT_GENRE_AUDIENCE, tables)
    approx_rows = films.approx_genre_audience(spark, tables).collect()
    assert len(approx_rows) == len(exact_rows)
    assert {row[:2]: row[2:] for row in approx_rows} == {
        (genre, year): (n_ratings, approx_count(n_users))
        for genre, year, n_ratings, n_users in exact_rows
    }
