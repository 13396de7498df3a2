"""The report jobs against their DuckDB reference SQL, on two data folders."""

from __future__ import annotations

import pytest

from platewise.plans import reports, reports_sql
from tests.oracle import assert_same_rows

UNORDERED = [
    ("parse_rating", reports_sql.PARSE_RATING_SQL),
    ("parse_cost", reports_sql.PARSE_COST_SQL),
    ("parse_flags", reports_sql.PARSE_FLAGS_SQL),
    ("assign_zone", reports_sql.ASSIGN_ZONE_SQL),
    ("primary_cuisine", reports_sql.PRIMARY_CUISINE_SQL),
    ("dedupe_listings", reports_sql.DEDUPE_LISTINGS_SQL),
    ("cleaned", reports_sql.CLEANED_LISTINGS_SQL),
    ("online_order_impact", reports_sql.ONLINE_ORDER_IMPACT_SQL),
]
ORDERED = [
    ("top_neighbourhoods", reports_sql.TOP_NEIGHBOURHOODS_SQL),
    ("cuisine_rankings", reports_sql.CUISINE_RANKINGS_SQL),
    ("type_performance", reports_sql.TYPE_PERFORMANCE_SQL),
    ("zone_market_gap", reports_sql.ZONE_MARKET_GAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,sql", UNORDERED)
def test_unordered_reports(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,sql", ORDERED)
def test_ordered_reports(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, data_dir), data_dir, sql, ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cost_quartiles_match_ntile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = assert_same_rows(reports.cost_quartiles(spark, data_dir), data_dir, reports_sql.COST_QUARTILES_SQL)
    keys = [(r[0], r[3]) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_popular_underperformers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = assert_same_rows(
        reports.popular_underperformers(spark, data_dir), data_dir, reports_sql.POPULAR_UNDERPERFORMERS_SQL
    )
    votes = [r[3] for r in got]
    assert votes == sorted(votes, reverse=True)


@pytest.mark.parametrize("name,sql", [
    ("unmapped_locations", reports_sql.UNMAPPED_LOCATIONS_SQL),
    ("zone_distribution", reports_sql.ZONE_DISTRIBUTION_SQL),
    ("cleaned_null_counts", reports_sql.CLEANED_NULL_COUNTS_SQL),
])
def test_cleaned_summaries(spark, odd_dir, name, sql):
    got = assert_same_rows(getattr(reports, name)(spark, odd_dir), odd_dir, sql)
    counts = [r[1] for r in got]
    assert counts == sorted(counts, reverse=True)
