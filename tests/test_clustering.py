"""Clustering: planted groups, scaling, validity of assignments, projections."""

from __future__ import annotations

import numpy as np
import pytest

from platewise.operators import clustering
from platewise.plans import clusters
from platewise.schemas import FEATURE_COLUMNS


def test_planted_clusters_recovered_with_inertia_16(spark):
    # Four centres (+-6, +-6), each with four points one unit away along the axes.
    pts = []
    for cx in (-6, 6):
        for cy in (-6, 6):
            for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                pts.append((f"p{len(pts):02d}", float(cx + dx), float(cy + dy)))
    df = spark.createDataFrame(pts, "neighbourhood string, x double, y double").repartition(3).cache()
    [fit] = clustering.best_kmeans(df, ["x", "y"], [4])
    assert abs(fit.cost - 16.0) < 1e-9
    assert fit.sizes.tolist() == [4, 4, 4, 4]
    assert sorted(map(tuple, fit.centres.round(9).tolist())) == [(-6, -6), (-6, 6), (6, -6), (6, 6)]


def test_all_runs_end_where_every_point_is_nearest_its_own_mean(spark):
    x = np.random.default_rng(8).normal(size=(300, 2))
    df = spark.createDataFrame([(f"p{i}", *map(float, p)) for i, p in enumerate(x)],
                               "neighbourhood string, x double, y double").repartition(4).cache()
    starts = [(k, seed) for k in (2, 5, 9) for seed in (1, 2)]
    fits = clustering.fit_runs(df, ["x", "y"], starts)
    assert [(f.k, f.seed) for f in fits] == starts
    for fit in fits:
        label = ((x[:, None] - fit.centres) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([x[label == i].mean(axis=0) for i in range(fit.k)])
        assert np.allclose(means, fit.centres, atol=1e-8)
        assert abs(((x - means[label]) ** 2).sum() - fit.cost) < 1e-6
        assert fit.sizes.tolist() == np.bincount(label).tolist()
    assert not np.allclose(fits[0].centres, fits[1].centres) or abs(fits[0].cost - fits[1].cost) < 1e-6


def test_too_few_different_points_are_an_error(spark):
    df = spark.createDataFrame([(f"p{i}", float(i % 2)) for i in range(6)], "neighbourhood string, x double")
    with pytest.raises(ValueError, match="3 non-empty clusters"):
        clustering.best_kmeans(df, ["x"], [3])


def test_inertia_falls_with_k_to_zero(spark):
    rows = [(f"n{i}", "Z", *(float((i * w) % 7) for w in (1, 2, 3, 4, 5)), i) for i in range(6)]
    points = spark.createDataFrame(rows, "neighbourhood string, zone string, " + ", ".join(
        f"{c} {'long' if c == 'cuisine_diversity' else 'double'}" for c in FEATURE_COLUMNS))
    curve = [(r.k, r.inertia) for r in clustering.elbow_curve(points).collect()]
    assert [k for k, _ in curve] == [2, 3, 4, 5, 6] and abs(curve[-1][1]) < 1e-12
    assert all(a[1] > b[1] for a, b in zip(curve, curve[1:]))


def test_standardise_uses_population_deviation(spark):
    rows = [(f"n{i}", "Z", float(v), 5.0, 1.0, 0.5, 0.5, 3) for i, v in enumerate((1, 2, 3))]
    pts = spark.createDataFrame(rows, "neighbourhood string, zone string, avg_rating double, avg_votes double, "
                                      "avg_cost double, pct_online_order double, pct_book_table double, "
                                      "cuisine_diversity long")
    out = clustering.standardize_features(pts).orderBy("neighbourhood").collect()
    assert [round(r["avg_rating"], 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert all(r["avg_votes"] == 0.0 for r in out)


def test_points_on_a_line_have_one_component(spark):
    rows = [(f"n{i}", "Z", *(float(i) * w for w in (1, 2, 3, 4, 5, 6))) for i in range(5)]
    scaled = spark.createDataFrame(rows, "neighbourhood string, zone string, " + ", ".join(
        f"{c} double" for c in FEATURE_COLUMNS))
    proj = clustering.pca_projection(scaled)
    assert [tuple(r) for r in proj.explained.orderBy("component").collect()] == [(1, 100.0), (2, 0.0)]
    assert all(abs(r["pc2"]) < 1e-9 for r in proj.points.collect())


def test_assignment_is_a_lloyd_fixed_point(spark, sf001):
    pts = clusters.points(spark, sf001)
    model = clustering.cluster_neighbourhoods(pts)
    scaled = clustering.apply_standardisation(pts, model.moments)
    table = scaled.join(model.assignments.select("neighbourhood", "cluster"), "neighbourhood").collect()
    x = np.array([[r[c] for c in FEATURE_COLUMNS] for r in table])
    labels = np.array([r["cluster"] for r in table])
    assert sorted(set(labels)) == [0, 1, 2, 3]
    means = np.array([x[labels == k].mean(axis=0) for k in range(4)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    firsts = [min(r["neighbourhood"] for r in table if r["cluster"] == k) for k in range(4)]
    assert firsts == sorted(firsts)
    sizes = {r["cluster"]: r["count"] for r in clustering.cluster_sizes(model.assignments).collect()}
    assert sum(sizes.values()) == len(table)
    scored = {r["neighbourhood"]: r["cluster"] for r in clustering.score_neighbourhoods(model, pts).collect()}
    assert scored == {r["neighbourhood"]: r["cluster"] for r in table}
