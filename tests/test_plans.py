"""Physical-plan properties: no Python evaluation, pushdown and pruning."""

from __future__ import annotations

import pytest

from platewise.plans import clusters, jobs, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    reports.top_neighbourhoods, reports.cuisine_rankings, reports.online_order_impact,
    reports.cost_quartiles, reports.popular_underperformers, reports.type_performance,
    reports.zone_market_gap, reports.dedupe_listings, reports.null_report, reports.raw_value_counts,
    reports.duplicate_count, reports.rating_by_neighbourhood, reports.cost_box_stats,
    reports.online_order_kpis, reports.top_decile_rating_gap, reports.dim_restaurant,
    clusters.neighbourhood_features, clusters.standardize_features, jobs.top_neighbourhoods_after_refresh,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_reports_run_without_python_evaluation(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fact_filters_reach_the_scan(spark, sf0001):
    plan = physical_plan(reports.top_neighbourhoods(spark, sf0001))
    assert "PushedFilters: [IsNotNull(location), IsNotNull(name)]" in plan


def test_single_column_reports_read_one_column(spark, sf0001):
    plan = physical_plan(reports.parse_rating(spark, sf0001))
    assert "ReadSchema: struct<rate:string>" in plan
    plan = physical_plan(reports.distinct_locations(spark, sf0001))
    assert "ReadSchema: struct<location:string>" in plan


def test_zone_lookup_is_broadcast_not_shuffled(spark, sf0001):
    plan = physical_plan(reports.zone_distribution(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_dimensions_do_not_read_free_text(spark, sf0001):
    for dimension in (reports.dim_location, reports.dim_restaurant, reports.dim_cuisine, reports.dim_restaurant_type):
        plan = physical_plan(dimension(spark, sf0001))
        assert "reviews_list" not in plan and "menu_item" not in plan


def test_underperformers_read_the_raw_listings_once(spark, sf0001):
    """Threshold, mean and result come from facts that were stored once."""
    plan = physical_plan(reports.popular_underperformers(spark, sf0001))
    assert "reviews_list" not in plan and "listings_raw" not in plan
