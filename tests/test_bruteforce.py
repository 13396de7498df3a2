"""Queries without reference SQL, checked against brute-force NumPy
computations on the collected (small) results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from platewise.operators import clustering
from platewise.operators import analytics
from platewise.plans import clusters, reports
from platewise.schemas import FEATURE_COLUMNS


def exact_percentile(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_approx_box_stats_within_one_percentile_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = reports.filter_listings(spark, data_dir).collect()
    costs = {}
    for r in facts:
        if r["avg_cost_for_two"] is not None:
            costs.setdefault(r["zone"], []).append(r["avg_cost_for_two"])
    for r in reports.approx_cost_box_stats(spark, data_dir).collect():
        values = costs[r["zone"]]
        assert r["min_cost"] == min(values) and r["max_cost"] == max(values)
        for p, col in ((0.25, "q1_cost"), (0.5, "median_cost"), (0.75, "q3_cost")):
            lo, hi = exact_percentile(values, max(p - 0.01, 0)), exact_percentile(values, min(p + 0.01, 1))
            assert lo - 1e-9 <= r[col] <= hi + 1e-9, (r["zone"], col)
        assert r["min_cost"] <= r["q1_cost"] <= r["median_cost"] <= r["q3_cost"] <= r["max_cost"]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_approx_underperformers_match_some_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = reports.filter_listings(spark, data_dir).collect()
    votes = [r["votes"] for r in facts if r["votes"] is not None]
    ratings = [float(r["rating"]) for r in facts if r["rating"] is not None]
    mean = sum(ratings) / len(ratings)
    lo, hi = exact_percentile(votes, 0.899), exact_percentile(votes, 0.901)
    got = Counter(tuple(r) for r in reports.approx_popular_underperformers(spark, data_dir).collect())
    candidates = sorted({lo, hi} | {float(v) for v in votes if lo <= v <= hi})
    wanted = [
        Counter((r["name"], r["neighbourhood"], r["zone"], r["votes"], r["rating"], r["avg_cost_for_two"])
                for r in facts
                if r["rating"] is not None and r["votes"] is not None and r["votes"] > t
                and float(r["rating"]) < mean)
        for t in candidates
    ]
    assert got in wanted


def test_approx_diversity_within_tolerance(spark, sf001):
    exact = {r["neighbourhood"]: r for r in clusters.neighbourhood_features(spark, sf001).collect()}
    approx = {r["neighbourhood"]: r for r in clusters.approx_cuisine_diversity(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for name, r in approx.items():
        d = exact[name]["cuisine_diversity"]
        assert abs(r["cuisine_diversity"] - d) <= max(1, 0.05 * d)
        assert [r[c] for c in FEATURE_COLUMNS[:-1]] == [exact[name][c] for c in FEATURE_COLUMNS[:-1]]


def test_pca_matches_numpy_eigendecomposition(spark, sf001):
    scaled = clustering.standardize_features(clusters.points(spark, sf001))
    rows = scaled.orderBy("neighbourhood").collect()
    x = np.array([[r[c] for c in FEATURE_COLUMNS] for r in rows])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred, rowvar=False))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(2):
        if vectors[np.argmax(np.abs(vectors[:, j])), j] < 0:
            vectors[:, j] *= -1
    expected = centred @ vectors[:, :2]
    proj = clustering.pca_projection(scaled)
    got = {r["neighbourhood"]: (r["pc1"], r["pc2"]) for r in proj.points.collect()}
    for i, r in enumerate(rows):
        assert np.allclose(got[r["neighbourhood"]], expected[i], rtol=1e-6, atol=1e-8)
    shares = [round(100 * v / values.sum(), 1) for v in values[:2]]
    assert [r["variance_pct"] for r in proj.explained.orderBy("component").collect()] == shares


def test_new_neighbourhoods_scored_by_nearest_centre(spark, sf001):
    model = clusters.fit(spark, sf001)
    later = clusters.points(spark, sf001, "listing_refresh")
    scaled = clustering.apply_standardisation(later, model.moments).orderBy("neighbourhood").collect()
    centres = sorted(model.centres.collect(), key=lambda r: r["cluster"])
    c = np.array([[r[f] for f in FEATURE_COLUMNS] for r in centres])
    got = {r["neighbourhood"]: r["cluster"] for r in clustering.score_neighbourhoods(model, later).collect()}
    for r in scaled:
        p = np.array([r[f] for f in FEATURE_COLUMNS])
        d = ((c - p) ** 2).sum(axis=1)
        assert got[r["neighbourhood"]] == int(np.argmin(d))


def test_market_gap_by_type_compares_like_with_like(spark):
    rows = [("Cafe", "North", 4.0, 300.0), ("Cafe", "South", 3.0, 500.0), ("Bar", "North", 2.0, 900.0),
            ("Cafe", "South", None, 100.0), (None, "South", 1.0, 1.0)]
    facts = spark.createDataFrame(rows, "type_name string, zone string, rating double, avg_cost_for_two double")
    got = {(r.type_name, r.zone): (r.rating_gap, r.restaurant_count, r.market_signal)
           for r in analytics.zone_market_gap_by_type(facts).collect()}
    assert got == {
        ("Cafe", "North"): (0.5, 1, analytics.LOW_COST_HIGH_QUALITY),
        ("Cafe", "South"): (-0.5, 1, analytics.HIGH_COST_LOW_QUALITY),
        ("Bar", "North"): (0.0, 1, analytics.BALANCED),
    }


def test_rating_changes_show_new_states_only(spark):
    schema = "url string, rating double, votes int"
    before = spark.createDataFrame(
        [("a", 4.0, 5), ("a", 3.0, 2), ("b", None, None), ("c", 2.0, 1), (None, 1.0, 1)], schema)
    after = spark.createDataFrame(
        [("a", 3.0, 2), ("b", 4.5, None), ("c", 2.0, 9), ("c", 2.5, 9), ("new", 1.0, 1), (None, 2.0, 2)], schema)
    got = {tuple(r) for r in analytics.rating_changes(before, after).collect()}
    assert got == {("b", None, 4.5, None, None), ("c", 2.0, 2.5, 1, 9)}


def test_cuisine_gaps_compare_with_peers_only(spark):
    places = spark.createDataFrame([("a", 0), ("b", 0), ("empty", 0), ("alone", 1)], "neighbourhood string, cluster int")
    facts = spark.createDataFrame(
        [("a", "Thai"), ("a", "Thai"), ("a", "Cafe"), ("b", "Cafe"), ("a", None), ("alone", "Thai"), ("other", "Thai")],
        "neighbourhood string, cuisine_name string")
    got = {(r[0], r[2]): (r.own_share, r.peer_share, r.share_gap) for r in analytics.cuisine_gaps(facts, places).collect()}
    assert got == {
        ("a", "Thai"): (2 / 3, 0, -2 / 3), ("a", "Cafe"): (1 / 3, 1, 1 - 1 / 3),
        ("b", "Thai"): (0, 2 / 3, 2 / 3), ("b", "Cafe"): (1, 1 / 3, 1 / 3 - 1),
        ("empty", "Thai"): (None, 0.5, None), ("empty", "Cafe"): (None, 0.5, None),
        ("alone", "Thai"): (1, None, None),
    }


def test_equal_reviews_of_an_outlet_count_once(spark):
    """The reviews are made up for the test."""
    rows = [
        ("u", 4.0, 10, "[('Rated 5.0', 'good'), ('Rated 2', 'bad')]"), ("u", 3.0, None, "[('Rated 2', 'bad') , ('Rated 5.0', 'good')]"),
        ("no reviews", 4.0, 1, "[]"), ("null text", 4.0, 1, None), ("unrated", None, 1, "[('Rated 5.0', 'x')]"), (None, 4.0, 1, "[('Rated 5.0', 'x')]"),
    ]
    listings = spark.createDataFrame(rows, "url string, rating double, votes int, reviews_list string")
    assert [tuple(r) for r in analytics.review_rating_gap(listings).collect()] == [("u", 4.0, 2, 3.5, 0.5)]


def test_cluster_stability_ignores_numbering(spark):
    first = spark.createDataFrame([("a1", 0), ("a2", 0), ("b1", 1), ("b2", 1), ("c1", 2), ("d1", 3)],
                                  "neighbourhood string, cluster int")
    refit = spark.createDataFrame([("a1", 3), ("a2", 3), ("b1", 0), ("b2", 1), ("c1", 1), ("new", 2)],
                                  "neighbourhood string, cluster int")
    rows = {r.neighbourhood: r for r in clustering.cluster_stability(first, refit).collect()}
    assert {n for n, r in rows.items() if r.kept} == {"a1", "a2", "b1", "c1"}
    assert {r.kept_share for r in rows.values()} == {4 / 6} and rows["d1"].refit_cluster is None
    assert {r.kept_share for r in clustering.cluster_stability(refit, refit).collect()} == {1.0}
