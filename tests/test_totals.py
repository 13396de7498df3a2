"""Stored totals per member, and the reports that follow from them."""

from __future__ import annotations

from collections import Counter

import pytest

from platewise.operators import analytics, totals
from platewise.plans import jobs
from platewise.plans.inputs import facts
from platewise.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_reports_from_totals_equal_those_from_facts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parts = [facts(spark, data_dir, d).cache() for d in ("listings_raw", "listing_refresh")]
    both = parts[0].unionByName(parts[1])
    stored = totals.added_up(totals.report_totals(parts[0]).unionByName(totals.report_totals(parts[1]))).cache()
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in totals.report_totals(both).collect()}
    zones = both.select("neighbourhood", "zone").distinct()
    assert totals.top_neighbourhoods(stored, zones).collect() == analytics.top_neighbourhoods(both).collect()
    for name in ("cuisine_rankings", "online_order_impact", "type_performance", "zone_market_gap"):
        got, want = (getattr(m, name)(df).collect() for m, df in ((totals, stored), (analytics, both)))
        assert Counter(map(tuple, got)) == Counter(map(tuple, want)), name


def test_totals_by_hand(spark):
    rows = [("a", "A", "North", "Thai", "Cafe", "4.1", 10, 100, True, None), ("b", "A", "North", None, "Cafe", "3.0", None, None, None, None),
            ("c", "B", "North", "Thai", None, None, 7, 70, True, None), ("a", "A", "North", "Thai", "Cafe", "4.1", 10, 100, True, None)]
    frame = spark.createDataFrame(
        rows, "name string, neighbourhood string, zone string, cuisine_name string, type_name string, rating string, "
        "votes int, avg_cost_for_two int, online_order_flag boolean, book_table_flag boolean")
    found = {(r[0], r[1]): [float(x) for x in r[2:]] for r in totals.report_totals(
        frame.withColumn("rating", frame.rating.cast("decimal(3,1)"))).collect()}
    three, two = [3, 11.2, 2, 20, 2, 200, 2, 8.2], [2, 8.2, 2, 20, 2, 200, 2, 8.2]
    assert found == {
        ("neighbourhood", "A"): three, ("zone", "North"): three, ("type_name", "Cafe"): three,
        ("cuisine_name", "Thai"): two, ("online_order_flag", "true"): two,
        ("online_order_flag", "none"): [1, 3.0, 0, 0, 0, 0, 0, 0],
    }


def test_stored_totals_cover_every_load(spark, sf0001, scratch_dir):
    got = jobs.update_report_totals(spark, sf0001, scratch_dir)
    want = totals.report_totals(jobs.facts_after_refresh(spark, sf0001))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    reports = jobs.reports_from_totals(Warehouse(spark, scratch_dir))
    assert reports["top_neighbourhoods"].collect() == jobs.top_neighbourhoods_after_refresh(spark, sf0001).collect()
