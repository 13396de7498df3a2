"""Profile, dashboard, accounting and feature jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from platewise.plans import clusters, clusters_sql, jobs, jobs_sql, reports, reports_sql
from tests.oracle import assert_same_rows

CASES = [
    (reports.table_shape, reports_sql.TABLE_SHAPE_SQL, True),
    (reports.null_report, reports_sql.NULL_REPORT_SQL, True),
    (reports.raw_value_counts, reports_sql.RAW_VALUE_COUNTS_SQL, False),
    (reports.distinct_locations, reports_sql.DISTINCT_LOCATIONS_SQL, True),
    (reports.top_primary_cuisines, reports_sql.TOP_PRIMARY_CUISINES_SQL, True),
    (reports.duplicate_count, reports_sql.DUPLICATE_COUNT_SQL, True),
    (reports.filter_listings, reports_sql.FILTER_LISTINGS_SQL, False),
    (reports.rating_by_neighbourhood, reports_sql.RATING_BY_NEIGHBOURHOOD_SQL, True),
    (reports.cuisine_scatter, reports_sql.CUISINE_SCATTER_SQL, False),
    (reports.online_order_kpis, reports_sql.ONLINE_ORDER_KPIS_SQL, False),
    (reports.cost_box_stats, reports_sql.COST_BOX_STATS_SQL, False),
    (reports.type_volume_share, reports_sql.TYPE_VOLUME_SHARE_SQL, True),
    (reports.top_decile_rating_gap, reports_sql.TOP_DECILE_RATING_GAP_SQL, False),
    (reports.online_order_uplift, reports_sql.ONLINE_ORDER_UPLIFT_SQL, False),
    (reports.review_rating_gap, reports_sql.REVIEW_RATING_GAP_SQL, False),
    (reports.better_alternatives, reports_sql.BETTER_ALTERNATIVES_SQL, False),
    (reports.disappointment_words, reports_sql.DISAPPOINTMENT_WORDS_SQL, False),
    (jobs.load_with_quarantine, jobs_sql.LOAD_WITH_QUARANTINE_SQL, False),
    (jobs.unify_member_spellings, jobs_sql.UNIFY_MEMBER_SPELLINGS_SQL, False),
    (jobs.load_reconciliation, jobs_sql.LOAD_RECONCILIATION_SQL, False),
    (jobs.refresh_member_changes, jobs_sql.REFRESH_MEMBER_CHANGES_SQL, True),
    (jobs.top_neighbourhoods_after_refresh, jobs_sql.TOP_NEIGHBOURHOODS_AFTER_REFRESH_SQL, True),
    (jobs.cuisine_rankings_after_refresh, jobs_sql.CUISINE_RANKINGS_AFTER_REFRESH_SQL, True),
    (clusters.neighbourhood_features, clusters_sql.NEIGHBOURHOOD_FEATURES_SQL, True),
    (clusters.complete_features, clusters_sql.COMPLETE_FEATURES_SQL, False),
    (clusters.standardize_features, clusters_sql.STANDARDIZE_FEATURES_SQL, False),
    (clusters.high_vote_outliers, clusters_sql.HIGH_VOTE_OUTLIERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


STORED = [
    (jobs.load_star_schema, jobs_sql.LOAD_STAR_COUNTS_SQL),
    (jobs.append_listing_batch, jobs_sql.APPEND_STAR_COUNTS_SQL),
    (jobs.write_clean_csv, jobs_sql.WRITE_CLEAN_CSV_SQL),
    (reports.constraint_violations, jobs_sql.CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_jobs_against_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_constraint_violations_on_odd_data(spark, odd_dir):
    got = assert_same_rows(reports.constraint_violations(spark, odd_dir), odd_dir, jobs_sql.CONSTRAINT_VIOLATIONS_SQL)
    assert any(r[1] == "not_null" and r[3] > 0 for r in got)
