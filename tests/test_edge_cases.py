"""Hand-built edge cases for parsing, exact rounding, ranks, tiles and percentiles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from platewise.functions import parse_cost, parse_flag, parse_rating, primary_cuisine
from platewise.operators import analytics, profile
from platewise.operators.common import assign_surrogate_keys, expand_counts, number_stored_rows, range_starts, store
from platewise.schemas import LISTING_FACT_COLUMNS

FACT_SCHEMA = (
    "name string, neighbourhood string, zone string, cuisine_name string, type_name string, "
    "rating decimal(3,1), votes int, avg_cost_for_two int, online_order_flag boolean, book_table_flag boolean"
)


def facts(spark, rows):
    full = [tuple(r.get(c) for c in LISTING_FACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def fact(**kw):
    base = {"name": "N", "neighbourhood": "A", "zone": "South", "cuisine_name": "Thai",
            "type_name": "Cafe", "rating": Decimal("4.0"), "votes": 10, "avg_cost_for_two": 500,
            "online_order_flag": True, "book_table_flag": False}
    base.update(kw)
    return base


def test_parse_rating_cost_flags_cuisine(spark):
    df = spark.createDataFrame(
        [("4.1/5",), ("4.1 /5",), ("4",), ("4/50",), ("NEW",), ("-",), ("",), (None,), ("nan",),
         ("4.1d",), ("3.5/5/5",), (" 3.9 /5 ",), (" 4.2/5",), ("Infinity",), ("1e999",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_rating("t")).collect()]
    assert got == [4.1, 4.1, 4.0, 40.0, None, None, None, None, None, None, 3.5, 3.9, 4.2, None, None]
    costs = spark.createDataFrame([("1,200",), ("800.0",), ("800.6",), ("free",), (" 600 ",), ("1,2OO",)], "t string")
    assert [r[0] for r in costs.select(parse_cost("t")).collect()] == [1200.0, 800.0, 800.6, None, 600.0, None]
    flags = spark.createDataFrame([("Yes",), ("No",), ("yes",), ("true",), (" Yes",), (None,)], "t string")
    assert [r[0] for r in flags.select(parse_flag("t")).collect()] == [True, False, None, None, None, None]
    cuisines = spark.createDataFrame([("Thai , Cafe",), (",Thai",), (None,), (" Café Crème, X",)], "t string")
    assert [r[0] for r in cuisines.select(primary_cuisine("t")).collect()] == ["Thai", "", None, "Café Crème"]


def test_mean_is_rounded_once(spark):
    rows = [fact(rating=Decimal("3.8"))] * 50 + [fact(rating=Decimal("3.7"))] * 951
    out = analytics.top_neighbourhoods(facts(spark, rows)).collect()
    assert out[0]["avg_rating"] == 3.70


def test_top_neighbourhoods_needs_ten_rated(spark):
    rows = [fact(neighbourhood="Nine")] * 9 + [fact(neighbourhood="Ten")] * 10
    assert [r["neighbourhood"] for r in analytics.top_neighbourhoods(facts(spark, rows)).collect()] == ["Ten"]


def test_quality_ranks_unrounded_type_ranks_rounded(spark):
    # Means 3.701 and 3.704: 1000 ratings each.
    rows = ([fact(cuisine_name="A", type_name="A", rating=Decimal("3.7"))] * 999
            + [fact(cuisine_name="A", type_name="A", rating=Decimal("4.7"))]
            + [fact(cuisine_name="B", type_name="B", rating=Decimal("3.7"))] * 996
            + [fact(cuisine_name="B", type_name="B", rating=Decimal("4.7"))] * 4)
    df = facts(spark, rows)
    q = {r["cuisine_name"]: r["quality_rank"] for r in analytics.cuisine_rankings(df).collect()}
    assert q == {"B": 1, "A": 2}
    t = {r["type_name"]: r["rating_rank"] for r in analytics.type_performance(df).collect()}
    assert t == {"A": 1, "B": 1}


def test_null_votes_rank_most_popular(spark):
    rows = [fact(cuisine_name="Quiet", votes=None), fact(cuisine_name="Loud", votes=1000)]
    ranks = {r["cuisine_name"]: r["popularity_rank"] for r in analytics.cuisine_rankings(facts(spark, rows)).collect()}
    assert ranks == {"Quiet": 1, "Loud": 2}


def test_online_order_impact_three_groups(spark):
    rows = [fact(online_order_flag=True), fact(online_order_flag=False), fact(online_order_flag=None)]
    labels = sorted(r["order_type"] for r in analytics.online_order_impact(facts(spark, rows)).collect())
    assert labels == ["No Online Order", "No Online Order", "Online Available"]


def test_cost_quartiles_ties_and_remainder(spark):
    rows = [fact(name=n, avg_cost_for_two=300) for n in "FEDCBA"]
    out = analytics.cost_quartiles(facts(spark, rows)).collect()
    assert [(r["name"], r["cost_quartile"]) for r in sorted(out, key=lambda r: r["name"])] == [
        ("A", 1), ("B", 1), ("C", 2), ("D", 2), ("E", 3), ("F", 4)
    ]


def test_cost_quartiles_match_ntile_on_skewed_zone(spark):
    # One zone holds most rows, with many identical (cost, name) rows.
    rows = ([fact(zone="Hot", name="Chain", avg_cost_for_two=400)] * 700
            + [fact(zone="Hot", name=f"R{i % 37}", avg_cost_for_two=100 + (i % 13) * 50) for i in range(500)]
            + [fact(zone="Cold", name=f"C{i}", avg_cost_for_two=200 + i) for i in range(7)])
    df = facts(spark, rows)
    got = sorted(tuple(r) for r in analytics.cost_quartiles(df).collect())
    from pyspark.sql import Window
    w = Window.partitionBy("zone").orderBy("avg_cost_for_two", "name")
    want = sorted(
        tuple(r) for r in df.filter(F.col("avg_cost_for_two").isNotNull())
        .select("zone", "name", "avg_cost_for_two", F.ntile(4).over(w).alias("q")).collect()
    )
    assert got == want


def test_one_price_may_hold_most_of_a_zone(spark):
    """Names of the one common price are ranked in ranges, and its listings fall in all quartiles."""
    rows = ([(f"N{i * 7919 % 3001:04d}", 300) for i in range(3001)] + [("N0005", 300)] * 900
            + [("Cheap", 100), ("Dear", 900)])
    df = facts(spark, [fact(zone="Hot", name=n, avg_cost_for_two=c) for n, c in rows])
    got = [(r["name"], r["avg_cost_for_two"], r["cost_quartile"]) for r in analytics.cost_quartiles(df).collect()]
    size, rest = divmod(len(rows), 4)
    sizes = [size + (i < rest) for i in range(4)]
    tiles = [t + 1 for t in range(4) for _ in range(sizes[t])]
    ranked = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == [(n, c, t) for (n, c), t in zip(ranked, tiles)]


def test_range_starts_add_up_across_ranges(spark):
    rows = [("a", i, i % 5 + 1) for i in range(1000)] + [("b", i, 1) for i in range(3)]
    out = range_starts(spark.createDataFrame(rows, "g string, o int, n long").repartition(5), ["g"], "o", "n", "s")
    starts = {(r.g, r.o): r.s for r in out.collect()}
    assert starts == {(g, o): sum(n for h, p, n in rows if h == g and p < o) for g, o, _ in rows}
    assert out.select("g", "o").distinct().count() == len(rows)


def test_stored_rows_get_dense_ids(spark, scratch_dir):
    """Over several files, some of them empty, with equal rows; each read gives the same ids."""
    rows = spark.range(500).select((F.col("id") % 3).alias("v")).repartition(6, "v")
    numbered = number_stored_rows(store(rows, scratch_dir), "n", start=11)
    first = sorted((r.n, r.v) for r in numbered.collect())
    assert [n for n, _ in first] == list(range(11, 511))
    assert first == sorted((r.n, r.v) for r in numbered.repartition(3).collect())
    assert number_stored_rows(store(rows.limit(0), f"{scratch_dir}/none"), "n").collect() == []


def test_expand_counts_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n long")
    out = [r["k"] for r in expand_counts(df, "n", ["k"], chunk_rows=4).collect()]
    assert out == ["a"] * 25 + ["b"]


def test_vote_threshold_interpolates(spark):
    rows = [fact(votes=1, rating=None), fact(votes=2, rating=Decimal("4.0")), fact(votes=10, rating=Decimal("3.0"))]
    df = facts(spark, rows)
    assert analytics.vote_threshold_and_mean(df).collect()[0]["_threshold"] == 8.4
    out = analytics.popular_underperformers(df).collect()
    assert [(r["votes"], r["rating"]) for r in out] == [(10, Decimal("3.0"))]


def test_zone_market_gap_signals(spark):
    rows = [fact(zone="Dear", avg_cost_for_two=900, rating=Decimal("3.0")),
            fact(zone="Cheap", avg_cost_for_two=300, rating=Decimal("4.5"))]
    out = {r["zone"]: r for r in analytics.zone_market_gap(facts(spark, rows)).collect()}
    assert out["Dear"]["city_avg_rating"] == 3.75
    assert out["Dear"]["rating_gap"] == -0.75 and out["Cheap"]["rating_gap"] == 0.75
    assert out["Dear"]["market_signal"] == analytics.HIGH_COST_LOW_QUALITY
    assert out["Cheap"]["market_signal"] == analytics.LOW_COST_HIGH_QUALITY


def test_null_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None,)] + [("x",)] * 15, "c string")
    assert profile.null_report(df).collect()[0]["null_pct"] == 6.2


def test_surrogate_keys_ignore_partitioning(spark):
    base = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string")
    one = {r["k"]: r["id"] for r in assign_surrogate_keys(base.coalesce(1), ["k"], "id").collect()}
    seven = {r["k"]: r["id"] for r in assign_surrogate_keys(base.repartition(7), ["k"], "id").collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(1, 501))
