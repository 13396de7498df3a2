"""The star schema and the warehouse store: ids, validation, replace, append, resume."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewise.operators import clean, star
from platewise.plans import jobs
from platewise.plans.inputs import raw_listings
from platewise.schemas import DIMENSION_TABLES, FACT_TABLE
from platewise.sources import warehouse
from platewise.sources.tables import read_zone_lookup
from platewise.sources.warehouse import Warehouse


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def cleaned_of(spark, data_dir, delivery="listings_raw"):
    return clean.clean_listings(raw_listings(spark, data_dir, delivery), read_zone_lookup(spark, data_dir))


def test_ids_are_dense_and_view_equals_facts(spark, sf0001, scratch_dir):
    cleaned = cleaned_of(spark, sf0001).cache()
    built = star.build_star(cleaned, scratch_dir)
    for name, df in built.tables().items():
        id_col = star.ID_COLUMNS[name]
        ids = sorted(r[0] for r in df.select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1)), name
    view = Counter(tuple(r) for r in built.listing_view().collect())
    direct = Counter(tuple(r) for r in star.listing_facts(cleaned).collect())
    assert view == direct
    bad = star.constraint_violations(built).filter(F.col("violations") > 0).collect()
    assert bad == []


def test_facts_are_joined_once_and_never_sorted(spark, sf0001, scratch_dir):
    """Numbering reads the stored facts: no join to a dimension, no shuffle of facts, no sort."""
    fact = star.build_star(cleaned_of(spark, sf0001).cache(), scratch_dir).fact
    plan = fact._jdf.queryExecution().executedPlan().toString().partition("BroadcastExchange")[0]
    assert plan.count("Join") == 1 and "Sort" not in plan and "Exchange" not in plan


def test_planted_violations_are_counted(spark):
    dims = {
        "dim_location": spark.createDataFrame([(1, "A", "South"), (1, "B", "East")],
                                              "location_id long, neighbourhood string, zone string"),
        "dim_restaurant": spark.createDataFrame([(1, None), (2, "x" * 256)], "restaurant_id long, name string"),
        "dim_cuisine": spark.createDataFrame([(1, "Thai", None)],
                                             "cuisine_id long, cuisine_name string, cuisine_category string"),
        "dim_restaurant_type": spark.createDataFrame([(1, "Cafe")], "rest_type_id long, type_name string"),
    }
    fact = spark.createDataFrame(
        [(1, 1, 1, 9, 1, 100.0, 5, 300.0, True, False)],
        "id long, restaurant_id long, location_id long, cuisine_id long, rest_type_id long, rating double, "
        "votes int, avg_cost_for_two double, online_order_flag boolean, book_table_flag boolean",
    )
    out = {(r.table_name, r.rule, r.column_name): r.violations
           for r in star.constraint_violations(star.Star(fact=fact, **dims)).collect()}
    assert out[("dim_restaurant", "not_null", "name")] == 1
    assert out[("dim_restaurant", "max_length", "name")] == 1
    assert out[("dim_location", "primary_key", "location_id")] == 1
    assert out[(FACT_TABLE, "foreign_key", "cuisine_id")] == 1
    assert out[(FACT_TABLE, "range", "rating")] == 1
    assert sum(out.values()) == 5


def test_load_replaces_and_refuses_violations(spark, sf0001, odd_dir, scratch_dir):
    first = counts(jobs.load_star_schema(spark, sf0001, scratch_dir))
    again = counts(jobs.load_star_schema(spark, sf0001, scratch_dir))
    assert first == again
    assert first[FACT_TABLE] == star.listing_facts(cleaned_of(spark, sf0001)).count()
    # The odd delivery has listings without a name: a null restaurant member.
    with pytest.raises(star.ConstraintViolation):
        jobs.load_star_schema(spark, odd_dir, scratch_dir + "/odd")
    assert Warehouse(spark, scratch_dir + "/odd").committed_batches() == []


def test_append_adds_only_new_members(spark, sf0001, scratch_dir):
    loaded = counts(jobs.load_star_schema(spark, sf0001, scratch_dir))
    wh = Warehouse(spark, scratch_dir)
    before = {n: {tuple(r) for r in wh.table(n).collect()} for n in DIMENSION_TABLES}
    cleaned = jobs.stage_cleaned(spark, raw_listings(spark, sf0001), read_zone_lookup(spark, sf0001),
                                 scratch_dir + "-staging/again")
    after = counts(jobs.append_cleaned(spark, cleaned, scratch_dir))
    for n in DIMENSION_TABLES:
        assert after[n] == loaded[n]
        assert {tuple(r) for r in wh.table(n).collect()} == before[n]
    assert after[FACT_TABLE] == 2 * loaded[FACT_TABLE]
    ids = [r[0] for r in wh.table(FACT_TABLE).select("id").collect()]
    assert len(ids) == len(set(ids))


def test_append_refresh_matches_union_of_members(spark, sf0001, scratch_dir):
    out = counts(jobs.append_listing_batch(spark, sf0001, scratch_dir))
    first, later = cleaned_of(spark, sf0001), cleaned_of(spark, sf0001, "listing_refresh")
    both = first.unionByName(later)
    assert out["dim_location"] == star.location_members(both).count()
    assert out["dim_restaurant"] == star.restaurant_members(both).count()
    assert out["dim_cuisine"] == star.cuisine_members(both).count()
    assert out["dim_restaurant_type"] == star.type_members(both).count()
    assert out[FACT_TABLE] == star.listing_facts(first).count() + star.listing_facts(later).count()
    wh = Warehouse(spark, scratch_dir)
    tables = wh.tables()
    orphans = tables[FACT_TABLE].join(tables["dim_location"], "location_id", "left_anti").count()
    assert orphans == 0
    for name, df in tables.items():
        ids = sorted(r[0] for r in df.select(star.ID_COLUMNS[name]).collect())
        assert ids == list(range(1, len(ids) + 1)), name


def stop_at(monkeypatch, step: str, table: str | None = None):
    """Make the warehouse fail at one of its writes, as if the process ended there."""
    original = getattr(Warehouse, step)

    def stopping(self, *args, **kwargs):
        if table is None:
            raise RuntimeError("stopped")
        if args[0] == table:
            original(self, table, args[1].limit(3))
            raise RuntimeError("stopped")
        return original(self, *args, **kwargs)

    monkeypatch.setattr(Warehouse, step, stopping)


STOPS = [("write_rows", "dim_location"), ("write_rows", "dim_restaurant_type"), ("write_rows", FACT_TABLE), ("commit", None)]


def files_under(folder: str) -> set[str]:
    return {os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names
            if not f.startswith(".")}


def test_resume_finishes_a_stopped_load(spark, sf0001, scratch_dir, monkeypatch):
    expected = counts(jobs.load_star_schema(spark, sf0001, scratch_dir + "/clean-run"))
    cleaned = cleaned_of(spark, sf0001).cache()
    root = scratch_dir + "/stopped"
    wh = Warehouse(spark, root)
    with monkeypatch.context() as patch:
        stop_at(patch, "write_rows", FACT_TABLE)
        with pytest.raises(RuntimeError):
            jobs.load_cleaned(spark, cleaned, root)
    assert wh.committed_batches() == []
    assert set(counts(wh.row_counts()).values()) == {0}
    assert counts(jobs.resume_load(spark, cleaned, root)) == expected
    assert counts(wh.scanned_row_counts()) == expected
    # Nothing is left but the tables' folders and one snapshot.
    used = {folder for folders in wh.snapshot()["folders"].values() for folder in folders}
    assert {os.path.dirname(f) for f in files_under(root)} == used | {"_snapshots"}


def test_stopped_writes_leave_the_tables_as_they_were(spark, sf0001, scratch_dir, monkeypatch):
    few = cleaned_of(spark, sf0001).orderBy("name", "votes", "url").limit(30).cache()
    jobs.load_cleaned(spark, few, scratch_dir)
    wh = Warehouse(spark, scratch_dir)

    def rows():
        return {name: sorted(map(tuple, df.collect()), key=str) for name, df in wh.tables().items()}

    before = rows()
    for step, table in STOPS:
        for write in (jobs.append_cleaned, jobs.load_cleaned):
            with monkeypatch.context() as patch:
                stop_at(patch, step, table)
                with pytest.raises(RuntimeError):
                    write(spark, renamed(few, "Invented Stopped", 5), scratch_dir)
            assert rows() == before, (step, table, write)
    jobs.load_cleaned(spark, few, scratch_dir)
    assert rows() == before
    used = {folder for folders in wh.snapshot()["folders"].values() for folder in folders}
    assert {os.path.dirname(f) for f in files_under(scratch_dir)} == used | {"_snapshots"}


def test_compaction_changes_files_only(spark, sf0001, scratch_dir, monkeypatch):
    cleaned = cleaned_of(spark, sf0001).cache()
    wh = Warehouse(spark, scratch_dir)
    for part in cleaned.orderBy("name", "votes", "url").limit(60).randomSplit([0.4, 0.3, 0.3], seed=4):
        jobs.append_cleaned(spark, part, scratch_dir)

    def rows():
        return {name: sorted(map(tuple, df.collect()), key=str) for name, df in wh.tables().items()}

    before, numbers = rows(), wh.committed_batches()
    with monkeypatch.context() as patch:
        stop_at(patch, "commit")
        with pytest.raises(RuntimeError):
            wh.compact()
    assert rows() == before
    # As many files as the rows fill, in the order of their ids.
    size = sum(wh.storage.size(folder) for folder in wh.snapshot()["folders"][FACT_TABLE])
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "PACKED_FILE", size // 2)
        wh.compact()
    assert wh.file_counts()[FACT_TABLE] == 2
    assert rows() == before
    packed = {r.table_name: r for r in jobs.compact_warehouse(spark, scratch_dir).collect()}
    assert rows() == before and wh.committed_batches() == numbers
    assert all(r.files_after == 1 and r.row_count == len(before[n]) for n, r in packed.items())
    assert packed[FACT_TABLE].files_before == 2
    version = wh.snapshot()["version"]
    wh.compact()
    assert wh.snapshot()["version"] == version
    jobs.append_cleaned(spark, cleaned.limit(5), scratch_dir)
    assert counts(wh.row_counts()) == counts(wh.scanned_row_counts())


def newest_by_hand(deliveries):
    """(newest rows per listing as a set of candidates, rows without a key)."""
    versions, keyless = {}, set()
    for rows in deliveries:
        latest = {}
        for r in rows:
            if r["url"] is None or r["listed_in_type"] is None:
                keyless.add(tuple(r))
            else:
                latest.setdefault((r["url"], r["listed_in_type"]), []).append(r)
        for key, candidates in latest.items():
            most = max(-1 if r["votes"] is None else r["votes"] for r in candidates)
            versions[key] = {tuple(r) for r in candidates if (-1 if r["votes"] is None else r["votes"]) == most}
    return versions, keyless


def test_merging_keeps_every_listing_once_in_its_newest_version(spark, sf0001, scratch_dir):
    merged = jobs.merge_latest_listings(spark, sf0001, scratch_dir).collect()
    versions, keyless = newest_by_hand(
        [clean.clean_listings(raw_listings(spark, sf0001, d), read_zone_lookup(spark, sf0001)).collect()
         for d in ("listings_raw", "listing_refresh")])
    keyed = [r for r in merged if r["url"] is not None and r["listed_in_type"] is not None]
    assert len(keyed) == len(versions)
    assert all(tuple(r) in versions[r["url"], r["listed_in_type"]] for r in keyed)
    others = [tuple(r) for r in merged if r["url"] is None or r["listed_in_type"] is None]
    assert len(others) == len(keyless) and set(others) == keyless
    wh = Warehouse(spark, scratch_dir)
    facts = sum(r["location"] is not None and r["name"] is not None for r in merged)
    assert counts(wh.scanned_row_counts())[FACT_TABLE] == facts
    again = jobs.merge_delivery(spark, sf0001, "listing_refresh", scratch_dir).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, merged))


def test_reset_leaves_empty_typed_tables(spark, sf0001, scratch_dir):
    jobs.load_star_schema(spark, sf0001, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    wh.reset()
    wh.reset()
    assert set(counts(wh.row_counts()).values()) == {0}
    wh.register_views("w_")
    assert spark.sql("SELECT count(*) FROM w_fact_restaurant_performance").collect()[0][0] == 0
    assert spark.table("w_dim_location").columns == ["location_id", "neighbourhood", "zone"]


def test_recorded_counts_equal_scanned_counts(spark, sf0001, scratch_dir):
    jobs.append_listing_batch(spark, sf0001, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    assert counts(wh.row_counts()) == counts(wh.scanned_row_counts())


def renamed(cleaned, cuisine: str, rows: int):
    return cleaned.orderBy("name", "votes").limit(rows).withColumn("primary_cuisine", F.lit(cuisine))


def test_stopped_append_leaves_nothing_to_the_next_delivery(spark, sf0001, scratch_dir, monkeypatch):
    cleaned = cleaned_of(spark, sf0001).cache()
    jobs.load_cleaned(spark, cleaned, scratch_dir)
    before = counts(Warehouse(spark, scratch_dir).row_counts())
    with monkeypatch.context() as patch:
        stop_at(patch, "write_rows", FACT_TABLE)
        with pytest.raises(RuntimeError):
            jobs.append_cleaned(spark, renamed(cleaned, "Invented Stopped", 5), scratch_dir)
    # A stopped append is no reason to load again: every fact stays.
    assert counts(jobs.resume_load(spark, cleaned.limit(1), scratch_dir)) == before
    jobs.append_cleaned(spark, cleaned.orderBy("name", "votes").limit(4), scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    assert wh.table("dim_cuisine").filter("cuisine_name = 'Invented Stopped'").count() == 0
    after = counts(wh.row_counts())
    assert after[FACT_TABLE] == before[FACT_TABLE] + 4
    assert after == counts(wh.scanned_row_counts())
