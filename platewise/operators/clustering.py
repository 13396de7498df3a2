"""Grouping neighbourhoods by dining pattern.

Six features per neighbourhood are aggregated from rated facts, standardised
with the population deviation, clustered with k-means (best of several seeded
starts, run to a fixed point, all starts sharing each pass over the points)
and projected on two principal components.  Only model parameters (centres, loadings) ever reach the driver;
the feature table itself stays a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numeric import rounded_avg, share_true
from platewise.operators.analytics import rated
from platewise.operators.common import stage
from platewise.schemas import FEATURE_COLUMNS

FEATURES = FEATURE_COLUMNS

# Centres that move less than this, in standard deviations, have settled.
SETTLED = 1e-9


# --- features ----------------------------------------------------------------------


def neighbourhood_features(facts: DataFrame, min_rated: int = 5,
                           approx_diversity: bool = False, rsd: float = 0.01) -> DataFrame:
    """Six dining features per neighbourhood with at least ``min_rated`` rated
    listings, largest first.

    Means are exact and rounded half away from zero (rating to 2 places,
    votes and cost to 0); the two flag shares count null as false and are
    fractions to 2 places; cuisine diversity counts distinct cuisines, exactly
    or, with ``approx_diversity``, with a HyperLogLog sketch.
    """
    diversity = (
        F.approx_count_distinct("cuisine_name", rsd) if approx_diversity
        else F.count_distinct("cuisine_name")
    )
    grouped = rated(facts).groupBy("neighbourhood", "zone").agg(
        F.count(F.lit(1)).alias("total_restaurants"),
        rounded_avg("rating", 2).alias("avg_rating"),
        rounded_avg("votes", 0, wide=True).alias("avg_votes"),
        rounded_avg("avg_cost_for_two", 0, wide=True).alias("avg_cost"),
        F.round(share_true("online_order_flag"), 2).cast("double").alias("pct_online_order"),
        F.round(share_true("book_table_flag"), 2).cast("double").alias("pct_book_table"),
        diversity.cast("long").alias("cuisine_diversity"),
    )
    return grouped.filter(F.col("total_restaurants") >= min_rated).orderBy(
        F.col("total_restaurants").desc(), F.col("neighbourhood").asc()
    )


def complete_features(features: DataFrame) -> DataFrame:
    """Neighbourhoods whose six features are all present."""
    return features.dropna(subset=FEATURES).select("neighbourhood", "zone", *FEATURES)


def feature_moments(points: DataFrame) -> DataFrame:
    """One row: mean and population deviation of each feature."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_mean_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}")]
    return points.agg(*aggs)


def apply_standardisation(points: DataFrame, moments: DataFrame) -> DataFrame:
    """z-scores of the six features with the given moments; sd 0 gives 0."""
    joined = points.crossJoin(F.broadcast(moments))
    scaled = {
        c: F.when(
            F.col(f"_sd_{c}") > 0,
            (F.col(c).cast("double") - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}"),
        ).otherwise(F.lit(0.0))
        for c in FEATURES
    }
    return joined.select("neighbourhood", "zone", *[scaled[c].alias(c) for c in FEATURES])


def standardize_features(points: DataFrame) -> DataFrame:
    """Standardise each feature to mean 0 and population deviation 1."""
    return apply_standardisation(points, feature_moments(points))


# --- k-means -----------------------------------------------------------------------


@dataclass
class KMeansFit:
    """One run: its centres, and the size and squared distances of their clusters."""

    k: int
    seed: int
    centres: np.ndarray
    sizes: np.ndarray
    cost: float = float("inf")


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of every row, ties to the lower cluster."""
    distance = ((x[:, None, :] - centres) ** 2).sum(axis=2)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(x)), cluster]


def _uniform(keys: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on key, seed and step only."""
    z = keys.view(np.uint64) ^ np.random.default_rng((seed, step)).integers(2**63, dtype=np.uint64)
    for shift in (30, 27, 31):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((z >> np.uint64(12)) + 0.5) / 2**52


def _add_starts(points: DataFrame, columns: list[str], runs: list[KMeansFit]) -> None:
    """Give every run one more starting centre, in one pass over the points.

    A point is drawn with a chance that grows with its squared distance to the
    run's centres so far: each point draws an exponential waiting time at that
    rate, and the first one wins.
    """
    shared = points.sparkSession.sparkContext.broadcast([(run.seed, run.centres) for run in runs])

    def race(batches):
        for batch in batches:
            if not len(batch):
                continue
            x, keys = np.column_stack([batch[c] for c in columns]), batch["_key"].to_numpy()
            firsts = []
            for seed, centres in shared.value:
                rate = _nearest(x, centres)[1] if len(centres) else np.ones(len(x))
                with np.errstate(divide="ignore"):
                    wait = -np.log(_uniform(keys, seed, len(centres))) / rate
                firsts.append((wait.min(), x[wait.argmin()].tolist()))
            waits, found = zip(*firsts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(found)), pa.int32()), pa.array(waits), pa.array(found)], ["run", "wait", "x"])

    won = points.mapInArrow(race, "run int, wait double, x array<double>").groupBy("run").agg(F.min_by("x", "wait").alias("x"))
    for row in won.collect():
        runs[row.run].centres = np.vstack([runs[row.run].centres, row.x])


def _move_centres(points: DataFrame, columns: list[str], runs: list[KMeansFit]) -> list[KMeansFit]:
    """Move every run's centres to their clusters' means, in one pass; returns the runs that changed."""
    shared = points.sparkSession.sparkContext.broadcast([run.centres for run in runs])
    sums = [f"s{i}" for i in range(len(columns))]

    def add(batches):
        for batch in batches:
            x = np.column_stack([batch[c] for c in columns])
            for number, centres in enumerate(shared.value):
                k = len(centres)
                cluster, distance = _nearest(x, centres)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * k, pa.int32()), pa.array(range(k), pa.int32()),
                     pa.array(np.bincount(cluster, minlength=k)), pa.array(np.bincount(cluster, distance, k)),
                     *(pa.array(np.bincount(cluster, values, k)) for values in x.T)],
                    ["run", "cluster", "n", "cost", *sums])

    schema = "run int, cluster int, n long, cost double, " + ", ".join(f"{s} double" for s in sums)
    added = points.mapInArrow(add, schema).groupBy("run", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "cost", *sums)])
    means, costs = [run.centres.copy() for run in runs], np.zeros(len(runs))
    for row in added.collect():
        runs[row.run].sizes[row.cluster] = row.n
        costs[row.run] += row.cost
        if row.n:
            means[row.run][row.cluster] = [row[s] / row.n for s in sums]
    changed = []
    for run, centres, cost in zip(runs, means, costs):
        if not np.allclose(run.centres, centres, rtol=0, atol=SETTLED):
            changed.append(run)
        run.centres, run.cost = centres, float(cost)
    return changed


def fit_runs(points: DataFrame, columns: list[str], starts: list[tuple[int, int]], max_iter: int = 300) -> list[KMeansFit]:
    """k-means for every (k, seed) of ``starts``, all runs together in each pass over the points.

    ``points`` has a key ``neighbourhood`` and the numeric ``columns``.  Runs
    start from centres far apart and go on until no centre moves, so every
    point is nearest its own cluster's mean.  The driver holds centres only.
    """
    keyed = points.select(F.xxhash64("neighbourhood").alias("_key"), *[F.col(c).cast("double") for c in columns])
    runs = [KMeansFit(k, seed, np.zeros((0, len(columns))), np.zeros(k, int)) for k, seed in starts]
    while growing := [run for run in runs if len(run.centres) < run.k]:
        _add_starts(keyed, columns, growing)
    moving = runs
    for _ in range(max_iter):
        if not moving:
            break
        moving = _move_centres(keyed, columns, moving)
    return runs


def _cheapest_full(points: DataFrame, columns: list[str], k: int, fits: list[KMeansFit], max_iter: int,
                   more_seeds: int = 20) -> KMeansFit:
    """The cheapest run with ``k`` non-empty clusters.

    If none of ``fits`` has that many, ``more_seeds`` further seeds are tried;
    after that a ``ValueError`` says that the points do not form k clusters.
    """
    full = [f for f in fits if f.sizes.all()]
    if not full:
        last = max(f.seed for f in fits)
        more = [(k, last + 1 + i) for i in range(more_seeds)]
        full = [f for f in fit_runs(points, columns, more, max_iter) if f.sizes.all()]
    if not full:
        raise ValueError(f"the points do not form {k} non-empty clusters")
    return min(full, key=lambda f: (f.cost, f.seed))


def best_kmeans(points: DataFrame, columns: list[str], k_values: list[int], n_init: int = 10, seed: int = 42,
                max_iter: int = 300) -> list[KMeansFit]:
    """For each k the cheapest of ``n_init`` runs seeded ``seed, seed+1, ...`` with k non-empty clusters."""
    fits = fit_runs(points, columns, [(k, seed + i) for k in k_values for i in range(n_init)], max_iter)
    return [_cheapest_full(points, columns, k, [f for f in fits if f.k == k], max_iter) for k in k_values]


def canonical_clusters(assigned: DataFrame, prediction_col: str = "_pred") -> DataFrame:
    """Renumber clusters 0..k-1 by each cluster's smallest neighbourhood name."""
    firsts = assigned.groupBy(prediction_col).agg(F.min("neighbourhood").alias("_first"))
    mapping = firsts.select(
        prediction_col,
        (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cluster"),
    )
    return assigned.join(F.broadcast(mapping), prediction_col).drop(prediction_col)


@dataclass
class ClusterModel:
    """A fitted clustering: moments for scaling and canonical cluster means."""

    moments: DataFrame
    centres: DataFrame  # cluster, six scaled feature means
    assignments: DataFrame  # neighbourhood, zone, six unscaled features, cluster
    cost: float


def cluster_neighbourhoods(points: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42,
                           max_iter: int = 300) -> ClusterModel:
    """k-means on standardised features; clusters numbered canonically.

    ``points`` are complete features (neighbourhood, zone, six features).
    The assignment table carries the unscaled features and ``cluster``.
    """
    spark = points.sparkSession
    moments = feature_moments(points)
    scaled = stage(spark, apply_standardisation(points, moments), "scaled-features")
    n = scaled.count()
    if k > n:
        raise ValueError(f"k={k} exceeds the number of points ({n})")
    [fit] = best_kmeans(scaled, FEATURES, [k], n_init, seed, max_iter)
    found = spark.createDataFrame(
        [(i, *map(float, centre)) for i, centre in enumerate(fit.centres)],
        "cluster int, " + ", ".join(f"{c} double" for c in FEATURES))
    predicted = assign_to_centres(scaled, found).select("neighbourhood", F.col("cluster").alias("_pred"))
    labels = stage(spark, canonical_clusters(predicted), "cluster-labels")
    assignments = points.join(labels, "neighbourhood")
    centres = scaled.join(labels, "neighbourhood").groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in FEATURES]
    )
    return ClusterModel(moments=moments, centres=centres, assignments=assignments, cost=fit.cost)


def elbow_curve(points: DataFrame, k_values: range = range(2, 11), n_init: int = 10,
                seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Least within-cluster sum of squares for each k (at most the point count).

    All runs of all k share their passes over the points.
    """
    spark = points.sparkSession
    scaled = stage(spark, standardize_features(points), "scaled-features")
    n = scaled.count()
    fits = best_kmeans(scaled, FEATURES, [k for k in k_values if k <= n], n_init, seed, max_iter)
    return spark.createDataFrame([(f.k, f.cost) for f in fits], "k int, inertia double").orderBy("k")


def assign_to_centres(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """Each point's nearest centre (squared Euclidean), ties to the lower id."""
    c = centres.select("cluster", *[F.col(f).alias(f"_c_{f}") for f in FEATURES])
    dist = sum((F.col(f) - F.col(f"_c_{f}")) ** 2 for f in FEATURES)
    scored = scaled.crossJoin(F.broadcast(c)).select(
        "neighbourhood", "zone", F.struct(dist.alias("d"), F.col("cluster").alias("cluster")).alias("_s")
    )
    return scored.groupBy("neighbourhood", "zone").agg(F.min("_s").alias("_s")).select(
        "neighbourhood", "zone", F.col("_s.cluster").alias("cluster")
    )


def score_neighbourhoods(model: ClusterModel, points: DataFrame) -> DataFrame:
    """Clusters of new neighbourhoods under a fitted model's scaling and centres."""
    scaled = apply_standardisation(points, model.moments)
    return assign_to_centres(scaled, model.centres)


# --- reports over an assignment -------------------------------------------------------


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("count")).orderBy("cluster")


def cluster_profiles(assignments: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Size, display name and unweighted mean of each unscaled feature per
    cluster, rounded to 2 places with exact halves to even."""
    profile = assignments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("count"),
        *[F.bround(F.avg(F.col(c).cast("decimal(20,12)")), 2).cast("double").alias(c) for c in FEATURES],
    )
    if names is None:
        named = profile.withColumn("cluster_name", F.lit(None).cast("string"))
    else:
        named = profile.join(names.select("cluster", "cluster_name"),
                             "cluster", "left")
    return named.select("cluster", "cluster_name", "count", *FEATURES).orderBy("cluster")


def top_cluster_members(assignments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` members with the most mean votes in each cluster."""
    order = Window.partitionBy("cluster").orderBy(F.col("avg_votes").desc(), F.col("neighbourhood").asc())
    return (
        assignments.select("cluster", "neighbourhood", F.row_number().over(order).alias("position"))
        .filter(F.col("position") <= n)
        .select("cluster", F.col("position").cast("int"), "neighbourhood")
        .orderBy("cluster", "position")
    )


def high_vote_outliers(points: DataFrame, percentile: float = 0.85) -> DataFrame:
    """Neighbourhoods whose mean votes are above the continuous percentile."""
    t = points.agg(F.percentile(F.col("avg_votes"), F.lit(percentile)).alias("_t"))
    return (
        points.crossJoin(F.broadcast(t))
        .filter(F.col("avg_votes") > F.col("_t"))
        .select("neighbourhood", "avg_votes")
    )


# --- principal components -----------------------------------------------------------


@dataclass
class Projection:
    points: DataFrame  # neighbourhood, pc1, pc2
    explained: DataFrame  # component, variance_pct


def pca_projection(scaled: DataFrame, k: int = 2) -> Projection:
    """Project standardised points on their first ``k`` principal components.

    MLlib computes the covariance on the executors and the eigenvectors from
    the 6 x 6 matrix.  Each component is signed so its largest absolute
    loading is positive, and points are centred before projection.
    """
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled).select("neighbourhood", "features")
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(vectors)
    loadings = model.pc.toArray()  # 6 x k
    explained = [float(v) for v in model.explainedVariance.toArray()]
    means = scaled.agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES])
    centred = scaled.crossJoin(F.broadcast(means))
    cols = []
    for j in range(k):
        column = [float(loadings[i][j]) for i in range(len(FEATURES))]
        pivot = max(range(len(column)), key=lambda i: abs(column[i]))
        sign = -1.0 if column[pivot] < 0 else 1.0
        expr = sum(
            F.lit(sign * column[i]) * (F.col(f) - F.col(f"_m_{f}")) for i, f in enumerate(FEATURES)
        )
        cols.append(expr.alias(f"pc{j + 1}"))
    projected = centred.select("neighbourhood", *cols)
    spark = scaled.sparkSession
    shares = spark.createDataFrame(
        [(j + 1, float(explained[j] * 100)) for j in range(k)], "component int, variance_pct double"
    ).select("component", F.round("variance_pct", 1).alias("variance_pct"))
    return Projection(points=projected, explained=shares)


def cluster_stability(first: DataFrame, refit: DataFrame) -> DataFrame:
    """Which neighbourhoods keep their cluster in a refitted model, and their share.

    Both inputs have neighbourhood and cluster.  The refit's clusters take the
    first model's ids, one to one, so that most neighbourhoods keep theirs; all
    renamings are tried, which suits a handful of clusters.  A neighbourhood
    that the refit lacks is not kept.
    """
    both = first.select("neighbourhood", F.col("cluster").alias("first_cluster")).join(
        refit.select("neighbourhood", F.col("cluster").alias("refit_id")), "neighbourhood", "left")
    counts = {(r[0], r[1]): r[2] for r in both.groupBy("first_cluster", "refit_id").count().collect()}
    ids = sorted({i for pair in counts for i in pair if i is not None})

    def keeping(names):
        return sum(counts.get((name, i), 0) for i, name in zip(ids, names))

    best = max(permutations(ids), key=keeping)
    renamed = F.lit(None).cast("int")
    for i, name in zip(ids, best):
        renamed = F.when(F.col("refit_id") == i, F.lit(name)).otherwise(renamed)
    return both.withColumn("refit_cluster", renamed).select(
        "neighbourhood", "first_cluster", "refit_cluster",
        F.coalesce(F.col("first_cluster") == F.col("refit_cluster"), F.lit(False)).alias("kept"),
        F.lit(keeping(best) / max(1, sum(counts.values()))).alias("kept_share"))
