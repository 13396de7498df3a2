"""Properties that hold for any input: partitioning invariance, quartile
balance, and the nightly flow ending with the same warehouse as load + append."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from platewise.operators import analytics, clean, star
from platewise.plans import jobs
from platewise.sources.tables import read_listings, read_zone_lookup
from platewise.sources.warehouse import Warehouse


def as_bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_listings(spark, odd_dir)
    lookup = read_zone_lookup(spark, odd_dir)
    one = star.listing_facts(clean.clean_listings(raw.coalesce(1), lookup))
    many = star.listing_facts(clean.clean_listings(raw.repartition(7), lookup))
    for report in (analytics.top_neighbourhoods, analytics.cuisine_rankings, analytics.cost_quartiles,
                   analytics.popular_underperformers, analytics.zone_market_gap):
        assert as_bag(report(one)) == as_bag(report(many)), report.__name__


def test_quartile_sizes_differ_by_at_most_one(spark, sf001):
    raw = read_listings(spark, sf001)
    facts = star.listing_facts(clean.clean_listings(raw, read_zone_lookup(spark, sf001)))
    sizes = analytics.cost_quartiles(facts).groupBy("zone", "cost_quartile").count().collect()
    by_zone = {}
    for r in sizes:
        by_zone.setdefault(r["zone"], {})[r["cost_quartile"]] = r["count"]
    for zone, tiles in by_zone.items():
        counts = [tiles.get(q, 0) for q in range(1, 5)]
        assert max(counts) - min(counts) <= 1, zone
        assert counts == sorted(counts, reverse=True), zone


def test_fact_rows_are_cleaned_rows_with_location_and_name(spark, odd_dir):
    cleaned = clean.clean_listings(read_listings(spark, odd_dir), read_zone_lookup(spark, odd_dir))
    facts = star.listing_facts(cleaned)
    expected = cleaned.filter(F.col("location").isNotNull() & F.col("name").isNotNull()).count()
    assert facts.count() == expected


def test_nightly_refresh_matches_load_then_append(spark, sf0001, scratch_dir):
    summary = {r["report"]: r["rows"] for r in jobs.nightly_listing_refresh(spark, sf0001, scratch_dir).collect()}
    assert summary["top_neighbourhoods"] == 10
    assert summary["neighbourhood_clusters"] == summary["complete_features"]
    nightly = {tuple(r) for r in Warehouse(spark, os.path.join(scratch_dir, "warehouse")).row_counts().collect()}
    direct = {tuple(r) for r in jobs.append_listing_batch(spark, sf0001, os.path.join(scratch_dir, "direct")).collect()}
    assert nightly == direct


def test_nightly_refresh_rerun_appends_nothing_twice(spark, sf0001, scratch_dir):
    jobs.nightly_listing_refresh(spark, sf0001, scratch_dir)
    first = {tuple(r) for r in Warehouse(spark, os.path.join(scratch_dir, "warehouse")).row_counts().collect()}
    jobs.nightly_listing_refresh(spark, sf0001, scratch_dir)
    again = {tuple(r) for r in Warehouse(spark, os.path.join(scratch_dir, "warehouse")).row_counts().collect()}
    assert again == first
