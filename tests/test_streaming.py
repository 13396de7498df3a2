"""Streaming jobs over files landing in a folder, with repeats across files and a restart."""

from __future__ import annotations

from collections import Counter

from platewise.operators import clean
from platewise.plans import jobs
from platewise.sources.tables import read_listings, read_zone_lookup
from platewise.streaming import listings_stream


def land(spark, rows_df, folder, name):
    rows_df.write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_cleaning_recognises_repeats_across_files_and_restarts(spark, odd_dir, scratch_dir):
    raw = read_listings(spark, odd_dir).cache()
    lookup = read_zone_lookup(spark, odd_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    inbox = scratch_dir + "/inbox"
    land(spark, first, inbox, "part=1")
    land(spark, first.limit(200), inbox, "part=2")  # repeats of rows already delivered
    out, ck = scratch_dir + "/cleaned", scratch_dir + "/ck"
    listings_stream.run_cleaning(spark, listings_stream.raw_listing_stream(spark, inbox, max_files_per_trigger=1),
                                 lookup, out, ck)
    land(spark, second, inbox, "part=3")
    result = listings_stream.run_cleaning(
        spark, listings_stream.raw_listing_stream(spark, inbox, max_files_per_trigger=1), lookup, out, ck)
    want = Counter(tuple(r) for r in clean.clean_listings(raw, lookup).collect())
    got = Counter(tuple(r) for r in result.select(*clean.CLEANED_COLUMNS).collect())
    assert got == want


def test_stream_aggregates_and_star_match_batch(spark, sf0001, scratch_dir):
    raw = read_listings(spark, sf0001)
    lookup = read_zone_lookup(spark, sf0001)
    inbox = scratch_dir + "/inbox"
    a, b = raw.randomSplit([0.6, 0.4], seed=3)
    land(spark, a, inbox, "part=1")
    land(spark, b.unionByName(a.limit(50)), inbox, "part=2")
    cleaned = clean.clean_listings(raw, lookup)
    listings_stream.run_cleaning(spark, listings_stream.raw_listing_stream(spark, inbox, max_files_per_trigger=1),
                                 lookup, scratch_dir + "/cleaned", scratch_dir + "/ck0")
    stream = listings_stream.cleaned_stream(spark, scratch_dir + "/cleaned")
    agg = stream.groupBy("zone").count()
    zones = listings_stream.run_complete_aggregate(spark, agg, scratch_dir + "/zones", scratch_dir + "/ck1")
    assert {tuple(r) for r in zones.collect()} == {tuple(r) for r in clean.zone_distribution(cleaned).collect()}
    star_counts = listings_stream.run_star_append(
        spark, listings_stream.raw_listing_stream(spark, inbox, max_files_per_trigger=1), lookup,
        scratch_dir + "/wh", scratch_dir + "/ck2")
    batch_counts = jobs.load_star_schema(spark, sf0001, scratch_dir + "/wh-batch")
    assert {tuple(r) for r in star_counts.collect()} == {tuple(r) for r in batch_counts.collect()}


def test_stream_append_after_other_loads_and_replay(spark, sf0001, scratch_dir):
    """A stream feeding a warehouse that already holds a load must not skip its
    first micro-batches, and replaying a committed micro-batch adds nothing."""
    raw = read_listings(spark, sf0001)
    lookup = read_zone_lookup(spark, sf0001)
    root = scratch_dir + "/wh"
    loaded = {tuple(r) for r in jobs.load_star_schema(spark, sf0001, root).collect()}
    inbox = scratch_dir + "/inbox"
    land(spark, raw, inbox, "part=1")
    stream = listings_stream.raw_listing_stream(spark, inbox)
    after = dict(tuple(r) for r in listings_stream.run_star_append(spark, stream, lookup, root, scratch_dir + "/ck").collect())
    before = dict(loaded)
    assert after["fact_restaurant_performance"] == 2 * before["fact_restaurant_performance"]
    for name in ("dim_location", "dim_restaurant", "dim_cuisine", "dim_restaurant_type"):
        assert after[name] == before[name]
    cleaned = clean.clean_listings(raw, lookup)
    again = dict(tuple(r) for r in jobs.append_cleaned(spark, cleaned, root, source=scratch_dir + "/ck#0").collect())
    assert again == after


def test_replayed_batch_is_compared_with_earlier_ones_only(spark, odd_dir, scratch_dir):
    raw = read_listings(spark, odd_dir).limit(60).cache()
    seen = scratch_dir + "/seen"
    first = listings_stream.unseen_rows(raw, 0, seen)
    n = first.count()
    assert n == clean.dedupe_listings(raw).count()
    first.select(listings_stream.ROW_DIGEST).write.parquet(seen + "/batch=0")
    assert listings_stream.unseen_rows(raw, 0, seen).count() == n
    assert listings_stream.unseen_rows(raw, 1, seen).count() == 0


def test_long_texts_of_a_micro_batch_are_digested_once(spark, sf0001, scratch_dir, monkeypatch):
    first, second = read_listings(spark, sf0001).randomSplit([0.5, 0.5], seed=5)
    land(spark, first.coalesce(1), scratch_dir + "/inbox", "part=1")
    land(spark, second.coalesce(1), scratch_dir + "/inbox", "part=2")
    digests, store = [], listings_stream.store

    def noted(df, path):
        digests.append(df._jdf.queryExecution().optimizedPlan().toString().count("sha2("))
        return store(df, path)

    monkeypatch.setattr(listings_stream, "store", noted)
    stream = listings_stream.raw_listing_stream(spark, scratch_dir + "/inbox", max_files_per_trigger=1)
    listings_stream.run_cleaning(spark, stream, read_zone_lookup(spark, sf0001), scratch_dir + "/out", scratch_dir + "/ck")
    assert sum(digests) == 2
