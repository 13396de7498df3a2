"""Documents whose sets of five-word shingles are alike (Jaccard similarity).

Two sets that reach the threshold share a shingle among the rarest of each: a
prefix.  A longer prefix must share correspondingly more of them.  Every
document picks the length that promises the least work, by estimated document
frequencies; a pair is a candidate when it shares as many prefix shingles as
the shorter-sighted of the two asks for, all of them early enough in both sets
to leave room for the overlap that is still missing.  Candidates are verified
on their whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.staging import id_buckets, in_buckets, shared_ids, staged, text_node, with_ids, without_ids
from platewise.llm.textops import mix64, text_blocks, word_shingles

# Cells of the frequency estimate, and parts it is summed in: 2 MB in all.
CELL_BITS, SLICES = 18, 64
MOST_MATCHES = 8
# Cost of verifying a candidate, in posting entries read.
VERIFY_COST = 50.0


def _distinct(shingles: np.ndarray, rows: np.ndarray, n: int):
    """Sorted distinct shingles of each of ``n`` rows."""
    edges = np.searchsorted(rows, np.arange(n + 1))
    return (np.unique(shingles[a:b]) for a, b in zip(edges[:-1], edges[1:]))


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per document its number of shingles and a 128-bit signature of the set.

    Rows with a ``slice`` hold part of the corpus's shingle counts by hash cell.
    """

    def scan(batches):
        cells = np.zeros(1 << CELL_BITS, np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("s1", pa.int64()),
                            ("s2", pa.int64()), ("slice", pa.int32()), ("counts", pa.binary())])
        for batch in batches:
            out = []
            for _, data, offsets in text_blocks(batch["text"]):
                for one in _distinct(*word_shingles(data, offsets), len(offsets) - 1):
                    np.add.at(cells, (one >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
                    out.append((len(one), one.sum(dtype=np.uint64), mix64(one).sum(dtype=np.uint64)))
            sets = np.array(out, np.uint64).reshape(-1, 3).view(np.int64)
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, sets.T.copy()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                schema=schema)
        parts = [p.tobytes() for p in np.split(cells, SLICES)]
        none = pa.nulls(SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, s1 long, s2 long, slice int, counts binary")


def _summed_cells(sets: DataFrame) -> np.ndarray:
    def add(batches):
        total = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
            ["slice", "counts"])

    parts = sets.filter("slice IS NOT NULL").select("slice", "counts").repartition("slice")
    cells = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), np.int64)
    for row in parts.mapInArrow(add, "slice int, counts binary").collect():
        cells[row.slice] += np.frombuffer(row.counts, np.int64)
    return cells.ravel()


def prefix_shingles(documents: DataFrame, cells: np.ndarray, threshold: int) -> DataFrame:
    """(shingle, doc_id, n, matches, place): every document's prefix, and how many it must share.

    ``place`` counts the rarer shingles of the document.  The prefix reaches far
    enough for partners of any size; its cost is estimated on the part that one
    of equal size would read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (1 + np.maximum(0, cells - 2 * cells.mean())).astype(np.float32))

    def emit(batches):
        frequency = shared.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch["text"]):
                found, sizes, asked = [], [], []
                for one in _distinct(*word_shingles(data, offsets), len(offsets) - 1):
                    n = len(one)
                    sizes.append(0)
                    asked.append(0)
                    if not n:
                        continue
                    cost = frequency[(one >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                    order = np.argsort(cost, kind="stable")
                    least = -(-threshold * n // 100)
                    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
                    overlap = -(-2 * threshold * n // (100 + threshold))
                    read = np.cumsum(cost[order])[n - overlap + matches - 1]
                    best = int(np.argmin(read * (1 + VERIFY_COST / matches)))
                    sizes[-1], asked[-1] = n, best + 1
                    found.append(one[order[:n - least + best + 1]])
                if found:
                    lengths = [len(f) for f in found]
                    rows = np.flatnonzero(sizes)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(found).view(np.int64)),
                        pa.array(np.repeat(ids[first + rows], lengths).astype(np.int64)),
                        pa.array(np.repeat(np.array(sizes, np.int32)[rows], lengths)),
                        pa.array(np.repeat(np.array(asked, np.int32)[rows], lengths)),
                        pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                    ], ["shingle", "doc_id", "n", "matches", "place"])

    return documents.select("doc_id", "text").mapInArrow(
        emit, "shingle long, doc_id long, n int, matches int, place int")


def _alike(n, m, threshold: int) -> F.Column:
    """Whether sets of these sizes can reach the threshold."""
    return 100 * F.least(n, m) >= threshold * F.greatest(n, m)


def verified(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) whose whole texts reach the threshold."""

    def compare(batches):
        kept = {}
        for batch in batches:
            linked = []
            ids = batch["a"].to_pylist()
            sets = [[], []]
            for side, column in zip(sets, ("text_a", "text_b")):
                if column == "text_a":
                    new = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
                    chosen = batch[column].take(pa.array(new, pa.int64()))
                else:
                    new, chosen = range(len(ids)), batch[column]
                for _, data, offsets in text_blocks(chosen):
                    side.extend(_distinct(*word_shingles(data, offsets), len(offsets) - 1))
                if column == "text_a":
                    kept = dict(zip(new, side))
            one = None
            for i, other in enumerate(sets[1]):
                one = kept.get(i, one)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= threshold * (len(one) + len(other) - both) and both > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(b, "b").join(a, "a").mapInArrow(compare, "a long, b long")


def _texts_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    ids = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id")
    return in_buckets(texts, "doc_id", id_buckets(ids, "doc_id"))


def _head_pairs(lists: DataFrame, threshold: int, turn: int) -> DataFrame:
    """One pair for each group: with the head of the prefix lists it shares most.

    Every turn draws other heads.
    """
    order = F.xxhash64(F.lit(turn), "doc_id") if turn else F.col("doc_id")
    head = F.min(F.struct(order.alias("order"), "doc_id", "n", "matches", "group")).over(Window.partitionBy("shingle"))
    return (
        lists.withColumn("head", head)
        .filter("group != head.group").filter(_alike(F.col("n"), F.col("head.n"), threshold))
        .groupBy("group", F.col("doc_id").alias("b"), F.col("head.doc_id").alias("a"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("matches", "head.matches")).alias("asked"))
        .filter("shared >= asked")
        .groupBy("group").agg(F.max(F.struct("shared", "a", "b")).alias("best"))
        .select("best.a", "best.b")
    )


def _regrouped(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that hold more than one group, with every document's present group."""
    everywhere = Window.partitionBy("shingle")
    return (
        lists.drop("group").join(groups, lists.doc_id == groups.id, "left")
        .select("shingle", "doc_id", "n", "matches", "place", F.coalesce("component", "doc_id").alias("group"))
        .withColumns({"low": F.min("group").over(everywhere), "high": F.max("group").over(everywhere)})
        .filter("low != high").drop("low", "high")
    )


def _early_enough(threshold: int) -> F.Column:
    """Whether a shingle that x and y share can be among the first they must share.

    Sets that reach the threshold share ``threshold / (100 + threshold)`` of
    their summed sizes.  When the last of the first ``matches`` shared shingles
    is met, both sets still hold all the others.
    """
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (100 + threshold) * (left + F.least("x.matches", "y.matches") - 1) >= threshold * (F.col("x.n") + F.col("y.n"))


def shingle_components(documents: DataFrame, threshold: int = 75) -> DataFrame:
    """Groups of documents that are linked by ``threshold`` percent similarity.

    Returns doc_id, n_shingles (set size) and component_id (the smallest
    doc_id reachable by links, itself included) for every row.  Null and empty
    texts, and texts of white space alone, have no shingles and no links.
    Rows that share an id are one node with the links of both: each text is
    compared on its own, then the groups of an id's texts are joined.  A null
    id is linked with nothing.
    """
    documents = documents.select("doc_id", "text")
    shared = shared_ids(documents, "doc_id")
    if shared.isEmpty():
        return _text_components(documents, threshold)
    several = with_ids(documents, shared, "doc_id").withColumn("node", text_node("doc_id", "text"))
    names = staged(several.select("node", F.col("doc_id").alias("name")).distinct(), "text-names")
    texts = without_ids(documents, shared, "doc_id").unionByName(several.select(F.col("node").alias("doc_id"), "text"))
    found = _text_components(texts, threshold)
    found = staged(found.join(names, found.doc_id == names.node, "left").select(
        F.coalesce("name", "doc_id").alias("doc_id"), "n_shingles", "component_id"), "text-groups")
    joined = connected_components(found.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")))
    found = found.drop("component_id").join(joined, found.doc_id == joined.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group"))
    least = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group", "left").select("doc_id", "n_shingles", "component_id")


def _text_components(documents: DataFrame, threshold: int) -> DataFrame:
    """``shingle_components`` of documents whose texts have ids of their own.

    Equal sets are represented by their smallest id.  Then each group is
    compared with one document of the prefix lists it shares most, turn after
    turn, as long as this joins groups.  Finally all candidates from different
    groups are compared, so no link between groups is missed; pairs within a
    group need no comparison.
    """
    sets = staged(shingle_sets(documents), "shingle-sets")
    cells = _summed_cells(sets)
    sizes = sets.filter("slice IS NULL").drop("slice", "counts")
    first = sizes.filter("n_shingles > 0").groupBy("s1", "s2", "n_shingles").agg(F.min("doc_id").alias("a"))
    equal = staged(
        sizes.join(first, ["s1", "s2", "n_shingles"]).filter("doc_id > a").select("a", F.col("doc_id").alias("b")),
        "equal-sets")
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    single = without_ids(texts, equal.select(F.col("b").alias("doc_id")).distinct(), "doc_id")

    of_shingle = Window.partitionBy("shingle")
    lists = staged(
        prefix_shingles(single, cells, threshold).withColumn("listed", F.count(F.lit(1)).over(of_shingle))
        .filter("listed > 1").drop("listed").withColumn("group", F.col("doc_id")),
        "prefix-lists")
    links, tried, joined, turn = equal, 1, 1, 0
    while joined * 10 > tried:
        pairs = staged(_head_pairs(lists, threshold, turn), "head-pairs")
        found = staged(verified(pairs, _texts_of(texts, pairs), threshold), "head-links")
        tried, joined, turn = pairs.count(), found.count(), turn + 1
        if joined:
            links = links.union(found)
            lists = staged(_regrouped(lists, connected_components(links)), "mixed-lists")

    # The commonest group of a list is compared with the others only.
    counts = lists.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("k"))
    main = counts.groupBy("shingle").agg(F.max(F.struct("k", "group")).alias("m")).select(
        "shingle", F.col("m.group").alias("main"))
    mixed = staged(lists.join(main, "shingle"), "mixed-lists")
    x, y = mixed.filter("group != main").alias("x"), mixed.alias("y")
    rest = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group"))
               & ((F.col("y.group") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
               & _alike(F.col("x.n"), F.col("y.n"), threshold) & _early_enough(threshold))
        .groupBy(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("asked"))
        .filter("shared >= asked")
    )
    rest = staged(rest, "other-pairs")
    more = verified(rest, _texts_of(texts, rest), threshold)
    found = connected_components(links.union(more))
    return sizes.join(found, sizes.doc_id == found.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
