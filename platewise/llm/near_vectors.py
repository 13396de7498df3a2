"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one and projected on random directions; the
quantised projections name a bucket in each of several tables.  Vectors that
share a bucket are compared exactly, by cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.staging import staged
from platewise.llm.textops import mix64

# Rows of a bucket that are compared at once; larger buckets are compared in
# pairs of parts, each a task of its own.
PART = 1024


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows end in zeros."""
    lengths = np.diff(np.asarray(lists.offsets)) if len(lists) else np.zeros(0, np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == lengths[0]).all():
        return values.reshape(len(lengths), -1)
    out = np.zeros((len(lengths), max(lengths, default=0)), values.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is neither null nor empty and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(~F.coalesce(bad, F.lit(True)))


def _hashed(tables: int, projections: int, width: float, seed: int):
    def run(batches):
        for batch in batches:
            x = matrix(batch["embedding"]).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            keys = np.zeros((len(x), tables), np.uint64)
            for t in range(tables):
                random = np.random.default_rng((seed, t))
                shifts = random.uniform(0, width, projections)
                lines = random.standard_normal((x.shape[1], projections))  # the same for longer vectors, and more
                cells = np.floor((x @ lines + shifts) / width).astype(np.int64)
                for column in cells.T:
                    keys[:, t] = mix64(keys[:, t] * np.uint64(31) + column.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), tables).cast(
                    pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    return run


def _compare(vectors, keys, ids, copies, part, table, low, high, threshold):
    """(links counted here, smallest id connected here) for the rows of one bucket or pair of parts."""
    cosine = vectors @ vectors.T
    linked = cosine >= threshold
    np.fill_diagonal(linked, False)
    component = ids.copy()
    if not linked.any():
        return np.zeros(len(ids), np.int64), component
    a, b = np.nonzero(linked)
    while True:
        before = component.copy()
        np.minimum.at(component, a, before[b])
        if (component == before).all():
            break
    # A pair counts in the first table where it meets, and in one pair of parts.
    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    new &= (part[a] != part[b]) if low != high else True
    return np.bincount(a[new], copies[b[new]], len(ids)).astype(np.int64), component


def _bucket_links(threshold: float):
    names = ["label", "table", "key", "low", "high"]

    def run(batches):
        waiting = None
        for batch in _with_end(batches):
            if batch is not None:
                waiting = pa.Table.from_batches([*(waiting.to_batches() if waiting else []), batch])
            if waiting is None or not len(waiting):
                continue
            groups = np.column_stack([waiting[n].to_numpy().astype(np.int64) for n in names])
            edges = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
            done = len(groups) if batch is None else (int(edges[-1]) if len(edges) else 0)
            if not done:
                continue
            ready = waiting.slice(0, done).combine_chunks().to_batches()[0]
            x = matrix(ready["embedding"]).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            keys, ids = matrix(ready["keys"]), ready["vec_id"].to_numpy()
            copies, part = ready["copies"].to_numpy(), ready["part"].to_numpy()
            links, least = np.zeros(done, np.int64), ids.copy()
            for a, b in zip(np.append(0, edges[edges < done]), np.append(edges[edges < done], done)):
                if b - a > 1:
                    _, table, _, low, high = groups[a]
                    links[a:b], least[a:b] = _compare(
                        x[a:b], keys[a:b], ids[a:b], copies[a:b], part[a:b], int(table), low, high, threshold)
            some = (links > 0) | (least != ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some]), pa.array(least[some])], ["vec_id", "links", "least"])
            waiting = waiting.slice(done)

    return run


def _with_end(batches):
    yield from batches
    yield None


def near_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 24, projections: int = 8,
                 width: float = 0.8, seed: int = 5) -> DataFrame:
    """Links between vectors of equal label whose cosine reaches ``threshold``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether it is its own) for every row.
    Vectors that are null, empty, zero or not finite, and those without a label,
    link with nothing.  Equal vectors are hashed once and counted as often as
    ids have them, so a row that is repeated whole counts once; each of its
    rows is returned.  Vectors may be of any length, also of several.

    At the threshold a pair meets in one of the 24 tables with a probability
    of about 0.98, and closer pairs almost surely.
    """
    good = finite_vectors(vectors.select("vec_id", "embedding", "label")).filter("label IS NOT NULL AND vec_id IS NOT NULL")
    good = good.filter(F.exists("embedding", lambda x: x != 0))
    equal = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies"))
    schema = "label int, embedding array<float>, vec_id long, copies long, keys array<long>"
    hashed = staged(equal.select(
        F.col("label").cast("int"), F.col("embedding").cast("array<float>"), "vec_id", "copies",
    ).mapInArrow(_hashed(tables, projections, width, seed), schema), "vector-keys")
    entries = hashed.select("vec_id", "label", F.posexplode("keys").alias("table", "key"))
    sizes = entries.groupBy("label", "table", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    placed = (
        entries.join(sizes, ["label", "table", "key"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("vec_id", "label", "table", "key", "part", F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high"))
    )
    count = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    group = ["label", "table", "key", "low", "high"]
    met = staged(
        placed.join(hashed.drop("label"), "vec_id").repartition(count, *group).sortWithinPartitions(*group, "vec_id")
        .mapInArrow(_bucket_links(threshold), "vec_id long, links long, least long"), "vector-links")
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(met.filter("least != vec_id").select(F.col("least").alias("a"), F.col("vec_id").alias("b")))
    first = (
        equal.withColumnRenamed("vec_id", "first").join(links, F.col("first") == links.vec_id, "left")
        .join(groups, F.col("first") == groups.id, "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component_id"))
    )
    rows = vectors.select("vec_id", "embedding", "label")
    linked = rows.join(first, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
