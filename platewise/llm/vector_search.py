"""Exact top-k inner-product search with MaxScore.

A query's terms are its components; a term's postings are the vectors whose
component has the same sign, which is where it adds to a score.  The best a
term can add bounds it.  Once k results are known, the terms whose bounds
together stay below the k-th score are non-essential: only vectors in the
postings of an essential term are scored, and the other terms are probed only
while a vector can still compete.  As long as the k-th score is not positive,
all vectors are scored.

Vectors lie in shards of bounded size.  A shard is indexed once and then
answers all queries, which are sent to it; the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.near_vectors import finite_vectors, matrix
from platewise.llm.staging import staged

# Components that a shard holds, and rows that a query looks at first.
CELLS, FIRST = 1 << 18, 256
# Tasks at most; beyond it a task answers for several shards, one after the other.
TASKS = 10_000


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Shard:
    """Vectors with their postings: a bitmap of rows for either sign of every component."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        self.positive, self.negative = (np.ascontiguousarray(np.packbits(x, axis=0).T) for x in (rows > 0, rows < 0))
        self.most, self.least = rows.max(axis=0), rows.min(axis=0)

    def _listed(self, query: np.ndarray, terms: np.ndarray, start: int, end: int) -> np.ndarray:
        """Rows from ``start`` (a multiple of 8) to ``end`` in the postings of any of ``terms``."""
        part = slice(start // 8, -(-end // 8))
        lists = np.where(query[terms, None] > 0, self.positive[terms, part], self.negative[terms, part])
        return start + np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(lists, axis=0)))

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) for a query, ties to the smaller id, without ``own``."""
        bounds = np.maximum(np.maximum(self.most * query, self.least * query), 0)
        order = np.argsort(-bounds, kind="stable")
        after = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what terms from here on can add
        scores, found = np.zeros(0, self.rows.dtype), np.zeros(0, np.int64)
        start, size = 0, FIRST
        while start < len(self.ids):
            end = min(start + size, len(self.ids))
            worst = scores[-1] if len(scores) == k else -np.inf
            done = int(np.argmax(after < worst)) if worst > 0 and after[-1] < worst else len(order)
            terms = order[:done]
            # Before the k-th score is positive a row in no postings can still compete.
            at = self._listed(query, terms, start, end) if worst > 0 else np.arange(start, end)
            at = at[self.ids[at] != own]
            partial = self.rows[np.ix_(at, terms)] @ query[terms]
            while True:
                alive = partial + after[done] >= worst
                at, partial = at[alive], partial[alive]
                if done == len(order) or not len(at):
                    break
                terms = order[done:done + 8]
                partial = partial + self.rows[np.ix_(at, terms)] @ query[terms]
                done += len(terms)
            scores, found = _best(np.append(scores, partial), np.append(found, self.ids[at]), k)
            start, size = end, 2 * size
        return scores, found


def _search(k: int, width: int, kind: type):
    """Answer the queries of every shard; its vectors come first."""

    def vectors(lists: pa.Array) -> np.ndarray:
        found = matrix(lists).astype(kind)
        return np.pad(found, ((0, 0), (0, width - found.shape[1])))

    def run(batches):
        current, held, index = None, [], None
        for batch in batches:
            marks = np.column_stack([batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
            edges = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *edges], [*edges, len(marks)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                shard, asks = marks[begin]
                if shard != current:
                    current, held, index = shard, [], None
                if not asks:
                    held.append((vectors(part["v"]), part["vec_id"].to_numpy()))
                    continue
                if held:
                    index, held = Shard(*map(np.concatenate, zip(*held))), []
                if index is None:
                    continue
                names = part["vec_id"].to_pylist()
                best = [index.best(query, own, k) for own, query in zip(names, vectors(part["v"]))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(names, [len(ids) for _, ids in best]).astype(np.int64)),
                    pa.array(np.concatenate([ids for _, ids in best])),
                    pa.array(np.concatenate([scores for scores, _ in best]).astype(np.int64)),
                ], ["query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best rows for every vector whose id is divisible by ``every``.

    Components count as floor(``scale`` * x); the score is their integer inner
    product, which must fit 64 bits.  Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id.  A query never finds rows of its
    own id.  Rows that share an id are one vector: the largest, component by
    component.  Vectors that are null, empty or not finite, and null ids, take
    no part; missing components of shorter vectors count as 0.
    """
    whole = staged(finite_vectors(vectors.select("vec_id", "embedding")).filter("vec_id IS NOT NULL").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    ).groupBy("vec_id").agg(F.max("v").alias("v")), "whole-vectors")
    size = whole.agg(
        F.coalesce(F.sum(F.size("v")), F.lit(0)).alias("cells"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width"),
        F.coalesce(F.max(F.array_max(F.transform("v", F.abs))), F.lit(0)).alias("largest")).first()
    shards = -(-size.cells // CELLS) or 1
    kind = np.float64 if size.largest**2 * size.width < 2**53 else np.int64  # sums of doubles are exact below
    rows = whole.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(False))
    asked = whole.filter(F.col("vec_id") % every == 0).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    found = rows.unionByName(asked).repartition(min(shards, TASKS), "shard").sortWithinPartitions("shard", "asks").mapInArrow(
        _search(k, size.width, kind), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
