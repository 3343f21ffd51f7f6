"""Check that every deterministic query matches its reference SQL."""

import pytest

from macadam.accidents import queries as accidents
from macadam.accidents import sql as accident_sql
from macadam.accidents import steps
from macadam.films import queries as films
from macadam.films import sql as film_sql
from macadam.realestate import queries as realestate
from macadam.realestate import sql as realestate_sql
from macadam.taxi import queries as taxi
from macadam.taxi import sql as taxi_sql
from tests.support import assert_matches_sql, sql_rows

REFERENCE_SQL = {
    accidents.fatality_rate_by_weather: accident_sql.FATALITY_RATE_BY_WEATHER,
    accidents.accidents_by_weekday_hour: accident_sql.ACCIDENTS_BY_WEEKDAY_HOUR,
    accidents.department_ranking: accident_sql.DEPARTMENT_RANKING,
    accidents.gold_export: accident_sql.SUMMARY_PREVIEW,
    accidents.row_counts: accident_sql.ROW_COUNTS,
    accidents.cleaning_audit: accident_sql.CLEANING_AUDIT,
    accidents.null_profile: accident_sql.NULL_PROFILE,
    accidents.numeric_summary: accident_sql.NUMERIC_SUMMARY,
    accidents.outlier_audit: accident_sql.OUTLIER_AUDIT,
    accidents.group_cardinality: accident_sql.GROUP_CARDINALITY,
    accidents.orphan_audit: accident_sql.ORPHAN_AUDIT,
    accidents.key_conflict_audit: accident_sql.KEY_CONFLICT_AUDIT,
    accidents.code_frequency_profile: accident_sql.CODE_FREQUENCY_PROFILE,
    accidents.handle_missing: accident_sql.PEOPLE_WITH_NULLS_FILLED,
    accidents.silver_scan_pruned: accident_sql.SELECTED_DEPARTMENTS,
    accidents.silver_year_reload: accident_sql.MONTH_PARTITION_SUMMARY,
    accidents.silver_department_update: accident_sql.NORMALIZED_DEPARTMENTS,
    accidents.usagers_upsert: accident_sql.CORRECTED_PEOPLE,
    accidents.person_profile: accident_sql.CASUALTIES_BY_AGE_AND_CATEGORY,
    accidents.four_table_join: accident_sql.DENORMALIZED_PEOPLE,
    accidents.severity_crosstab: accident_sql.SEVERITY_CROSSTAB,
    accidents.accident_summary: accident_sql.ACCIDENT_SUMMARY,
    accidents.fatality_rate_by_factor: accident_sql.FATALITY_RATE_BY_FACTOR,
    accidents.vehicle_category_pairs: accident_sql.VEHICLE_CATEGORY_PAIRS,
    accidents.severity_revision_matrix: accident_sql.SEVERITY_REVISION_MATRIX,
    accidents.accident_running_total: accident_sql.RUNNING_TOTALS,
    accidents.accident_moving_average: accident_sql.MOVING_AVERAGE,
    accidents.accident_monthly_trend: accident_sql.MONTHLY_TREND,
    accidents.commune_ranking: accident_sql.COMMUNE_RANKING,
    accidents.accident_hotspot_grid: accident_sql.HOTSPOT_GRID,
    accidents.accident_hotspot_clusters: accident_sql.HOTSPOT_CLUSTERS,
    accidents.code_drift_by_year: accident_sql.CODE_DRIFT_BY_YEAR,
    accidents.fatality_rate_intervals: accident_sql.FATALITY_RATE_INTERVALS,
    accidents.fatality_rate_by_speed_limit: accident_sql.FATALITY_RATE_BY_SPEED_LIMIT,
    accidents.misplaced_accidents: accident_sql.LOCATION_OUTLIERS,
    steps.repeated_rows: accident_sql.DUPLICATE_COUNTS,
    steps.distinct_people: accident_sql.DISTINCT_PEOPLE,
    steps.keyed_vehicles: accident_sql.VEHICLES_WITH_NON_NULL_KEY,
    steps.parsed_coordinates: accident_sql.PARSED_COORDINATES,
    steps.bounded_coordinates: accident_sql.BOUNDED_COORDINATES,
    steps.bounded_birth_years: accident_sql.BOUNDED_BIRTH_YEARS,
    steps.bounded_speed_limits: accident_sql.BOUNDED_SPEED_LIMITS,
    steps.vehicles_stored_by_category: accident_sql.ALL_VEHICLES,
    steps.accident_hours: accident_sql.ACCIDENT_HOURS,
    steps.accident_dates: accident_sql.ACCIDENT_DATES,
    steps.accident_weekdays: accident_sql.ACCIDENT_WEEKDAYS,
    steps.accident_outlines: accident_sql.ACCIDENT_PLACES_AND_TIMES,
    steps.death_flags: accident_sql.DEATH_FLAGS,
    steps.people_with_weather: accident_sql.PEOPLE_WITH_WEATHER,
    steps.accidents_by_department_and_light: accident_sql.ACCIDENTS_BY_DEPARTMENT_AND_LIGHT,
    steps.department_shares: accident_sql.DEPARTMENT_SHARES,
    steps.fatality_rate_by_person_category: accident_sql.FATALITY_RATE_BY_PERSON_CATEGORY,
    steps.vehicle_category_ranking: accident_sql.VEHICLE_CATEGORY_RANKING,
    steps.largest_accidents: accident_sql.LARGEST_ACCIDENTS,
    taxi.taxi_trip_measures: taxi_sql.TRIP_MEASURES,
    taxi.taxi_zone_lookup: taxi_sql.TRIPS_WITH_ZONES,
    taxi.taxi_top_routes: taxi_sql.TOP_ROUTES,
    taxi.taxi_revenue_by_weekday_hour: taxi_sql.REVENUE_BY_WEEKDAY_HOUR,
    taxi.taxi_zone_tip_ranking: taxi_sql.ZONE_TIP_RANKING,
    taxi.taxi_monthly_trend: taxi_sql.MONTHLY_TREND,
    taxi.taxi_fare_anomalies: taxi_sql.UNUSUAL_FARES,
    taxi.taxi_tip_regression: taxi_sql.TIP_REGRESSION,
    taxi.taxi_tip_predictions: taxi_sql.TIP_PREDICTIONS,
    realestate.property_price_per_m2: realestate_sql.PRICE_PER_M2,
    realestate.property_commune_ranking: realestate_sql.COMMUNE_RANKING,
    realestate.property_monthly_prices: realestate_sql.MONTHLY_PRICES,
    realestate.property_type_share: realestate_sql.TYPE_SHARES,
    realestate.property_deed_prices: realestate_sql.DEED_PRICES,
    films.movies_top_rated: film_sql.TOP_RATED,
    films.genre_popularity: film_sql.GENRE_POPULARITY,
    films.ratings_per_user: film_sql.USER_ACTIVITY,
    films.rating_monthly_trend: film_sql.MONTHLY_TREND,
    films.movie_ranking_by_genre: film_sql.RANKING_BY_GENRE,
    films.similar_movies: film_sql.SIMILAR_FILMS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), REFERENCE_SQL[query], tables)


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (accidents.fatality_rate_by_weather, "pct_killed"),
        (accidents.accidents_by_weekday_hour, "n_accidents"),
        (accidents.department_ranking, "n_accidents"),
    ],
)
def test_summaries_are_sorted_by_measure_descending(
    spark, typical_tables, query, measure
):
    values = [row[measure] for row in query(spark, typical_tables).collect()]
    assert values == sorted(values, reverse=True)


def test_accidents_are_sorted_newest_first(spark, tables):
    sorted_rows = steps.accidents_newest_first(spark, tables).collect()
    assert sorted_rows == sql_rows(accident_sql.ACCIDENTS_NEWEST_FIRST, tables)
