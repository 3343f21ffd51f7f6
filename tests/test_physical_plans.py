"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from macadam.accidents import queries as accidents
from macadam.films import queries as films
from macadam.realestate import queries as realestate
from macadam.runtime import settings
from macadam.taxi import queries as taxi
from tests.support import get_final_physical_plan

# Expected number of file scans for each query: one per input table.
EXPECTED_SCAN_COUNTS = {
    accidents.fatality_rate_by_weather: 2,
    accidents.department_ranking: 1,
    accidents.group_cardinality: 1,
    accidents.null_profile: 4,
    accidents.orphan_audit: 4,
    accidents.accident_summary: 4,
    accidents.four_table_join: 4,
    accidents.severity_crosstab: 4,
    accidents.vehicle_category_pairs: 2,
    accidents.commune_ranking: 1,
    accidents.accident_hotspot_grid: 2,
    taxi.taxi_monthly_trend: 1,
    realestate.property_commune_ranking: 1,
    films.approx_genre_audience: 2,
}


@pytest.fixture
def plan_of(spark, typical_tables):
    """Yield a function returning a query's plan, with auto-broadcast off to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield lambda query: get_final_physical_plan(query(spark, typical_tables))


@pytest.mark.parametrize("query", EXPECTED_SCAN_COUNTS)
def test_scans_each_table_once_without_python_udfs_or_cross_joins(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == EXPECTED_SCAN_COUNTS[query]
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(accidents.vehicle_category_pairs)
    assert "EqualTo(grav,2)" in plan
    assert "ReadSchema: struct<num_acc:bigint,grav:int>" in plan


def test_top_n_avoids_global_sort(plan_of):
    plan = plan_of(taxi.taxi_top_routes)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_rank_limit_applies_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(accidents.commune_ranking))


def test_zone_lookup_join_does_not_shuffle_trips(plan_of):
    assert "hashpartitioning" not in plan_of(taxi.taxi_zone_lookup)


def test_four_table_join_salts_skewed_accident_key(plan_of):
    assert re.search(
        r"hashpartitioning\(num_acc#\w+, _slice", plan_of(accidents.four_table_join)
    )
