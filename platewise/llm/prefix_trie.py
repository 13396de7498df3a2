"""Shared beginnings of conversations, as a trie of turns.

Every node is a distinct sequence of first turns.  Distinct conversations are
sorted by their turns and dealt into shards.  A shard writes its part of the
trie as balanced parentheses, where a subtree is what lies between a
parenthesis and its partner, so sums over subtrees are differences of running
sums.  Neighbouring shards share nodes only on the first and the last path of
each: these spines carry the sums of what hangs off them, and are merged in
the same way until one shard holds all that are left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.staging import staged

# Turns, and at least so many paths, that one shard takes.
SHARD_TURNS = 1 << 19
SHARD_PATHS = 16

NOTHING = hashlib.sha256().hexdigest()
NO_MEMBER = np.iinfo(np.int64).max
# What nodes that are finished have left with a node of a spine, and the conversations that end there.
LOADS = ("convs", "least", "children", "leaves", "saved")
NODES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
RESULT = pa.schema([
    *((c, pa.int64()) for c in NODES), ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()),
    ("path", pa.list_(pa.struct([(c, pa.int64()) for c in ("a", "b", "size")]))),
    ("loads", pa.list_(pa.struct([*((c, pa.int64()) for c in ("depth", *LOADS)), ("ends", pa.string())]))),
])
RESULT_DDL = (
    ", ".join(f"{c} long" for c in NODES) + ", ends_sha256 string, node binary, parent binary, "
    "path array<struct<a: long, b: long, size: long>>, "
    f"loads array<struct<depth: long, {', '.join(f'{c}: long' for c in LOADS)}, ends: string>>"
)


class Parentheses:
    """A tree as balanced parentheses, with the least excess of blocks that double in size."""

    def __init__(self, opens: np.ndarray):
        self.opens = np.flatnonzero(opens)
        excess = np.cumsum(np.where(opens, 1, -1))
        size = 1 << int(len(opens)).bit_length()
        self.blocks = [np.concatenate([excess, np.full(size - len(opens), -1)])]
        while len(self.blocks[-1]) > 1:
            self.blocks.append(self.blocks[-1].reshape(-1, 2).min(axis=1))

    def find_close(self) -> np.ndarray:
        """Where each open parenthesis is closed: the next place with a smaller excess."""
        below = self.blocks[0][self.opens]
        at, level = self.opens + 1, np.full(len(self.opens), -1)
        for k, least in enumerate(self.blocks):
            todo = level < 0
            check = todo & ((at & 1 == 1) | (len(least) == 1))
            found = check.copy()
            found[check] = least[at[check]] < below[check]
            level[found] = k
            todo &= ~found
            at[todo] = (at[todo] + 1) >> 1
        for k in range(len(self.blocks) - 1, 0, -1):
            down = level >= k
            at[down] *= 2
            at[down] += self.blocks[k - 1][at[down]] >= below[down]
        return at

    def leaf_ranks(self, among: np.ndarray) -> np.ndarray:
        """Number of pairs "()" before each node (and after the last), counting nodes in ``among``."""
        close = np.append(self.opens[1:], -1) != self.opens + 1
        return np.concatenate([[0], np.cumsum(close & among)])


def range_min(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minimum of ``values[start:end]`` for many ranges, none of them empty."""
    out, step = np.empty(len(start), values.dtype), 1
    while len(values):
        now = (end - start >= step) & (end - start < 2 * step)
        out[now] = np.minimum(values[start[now]], values[end[now] - step])
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return out


class Trie:
    """The trie of sorted paths, nodes in the order in which they first occur."""

    def __init__(self, lengths: np.ndarray, turns: np.ndarray):
        """``turns`` holds the (a, b, size) rows of all paths, one path after the other."""
        paths = len(lengths)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        row = np.repeat(np.arange(paths), lengths)
        depth = np.arange(len(turns)) - starts[row]
        before = np.where((row > 0) & (depth < lengths[row - 1]), starts[row - 1] + depth, -1)
        same = (before >= 0) & (turns[:, :2] == turns[before, :2]).all(axis=1) if len(turns) else depth < 0
        shared = np.zeros(paths, np.int64)
        some = lengths > 0
        if some.any():
            shared[some] = np.minimum.reduceat(np.where(same, lengths[row], depth), starts[some])
        new = depth >= shared[row]
        self.depth = np.insert(depth[new] + 1, 0, 0)
        self.size = np.insert(turns[new, 2], 0, 0)
        self.turn = np.insert(turns[new, :2], 0, 0, axis=0)
        n = len(self.depth)
        opened = lengths - shared
        opened[0] += 1
        closed = np.append(np.insert(lengths[:-1] - shared[1:], 0, 0), lengths[-1] + 1)
        runs = np.stack([closed, np.append(opened, 0)], axis=1).ravel()
        self.tree = Parentheses(np.repeat(np.tile([False, True], paths + 1), runs))
        self.end = np.arange(n) + (self.tree.find_close() - self.tree.opens + 1) // 2
        self.last = np.cumsum(opened) - 1
        self.by_depth = np.sort(self.depth * n + np.arange(n))
        self.parent = self.on_path(np.arange(n), self.depth - 1)
        self.parent[0] = -1

    def on_path(self, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The ancestor of ``node`` at ``depth``, or itself: the latest node there."""
        n = len(self.depth)
        return self.by_depth[np.searchsorted(self.by_depth, depth * n + node, side="right") - 1] % n

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over every node's subtree."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.end] - total[:-1]

    def names(self, nodes: np.ndarray) -> dict[int, bytes]:
        """Digests of the turns from the root to ``nodes``, whose ancestors must be among them."""
        hashes: dict[int, hashlib.blake2b] = {}
        for node in nodes.tolist():
            known = hashes[int(self.parent[node])].copy() if node else hashlib.blake2b(digest_size=16)
            if node:
                known.update(self.turn[node].tobytes())
            hashes[node] = known
        return {node: known.digest() for node, known in hashes.items()}


def _lists(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Lengths of a column of lists of structs, and the structs' fields."""
    lengths = np.diff(column.offsets.to_numpy()).astype(np.int64)
    inner = column.flatten()
    return lengths, {f.name: inner.field(k).to_numpy(zero_copy_only=False) for k, f in enumerate(inner.type)}


def _shard(rows: pa.Table, merged: bool, last: bool) -> tuple[dict, list[dict]]:
    """Finished nodes of one shard, as columns, and the paths that neighbours share."""
    lengths, turns = _lists(rows["path"].combine_chunks())
    trie = Trie(lengths, np.stack([turns[c] for c in ("a", "b", "size")], axis=1))
    n = len(trie.depth)
    counts, given = _lists(rows["loads"].combine_chunks())
    at = trie.on_path(trie.last[np.repeat(np.arange(len(lengths)), counts)], given["depth"])
    load = {c: np.zeros(n, np.int64) for c in LOADS}
    load["least"][:] = NO_MEMBER

    def add(nodes, values):
        for c in LOADS:
            (np.minimum if c == "least" else np.add).at(load[c], nodes, values[c])

    add(at, given)
    ends = np.full(n, None, object)
    known = np.not_equal(given["ends"], None).astype(bool)
    ends[at[known]] = given["ends"][known]

    children = load["children"] + np.bincount(trie.parent[1:], minlength=n)
    leaves = trie.tree.leaf_ranks(load["children"] == 0)
    convs = trie.below(load["convs"])
    values = {
        "convs": convs,
        "least": range_min(load["least"], np.arange(n), trie.end),
        "children": np.ones(n, np.int64),
        "leaves": leaves[trie.end] - leaves[:-1] + trie.below(load["leaves"]),
        "saved": trie.below(load["saved"] + (convs - 1) * trie.size),
    }

    spine = np.zeros(n, bool)
    first, final = (trie.on_path(np.full(m + 1, trie.last[i]), np.arange(m + 1))
                    for i, m in ((0, int(lengths[0])), (-1, int(lengths[-1]))))
    if not last:
        spine[first] = spine[final] = True
    done = np.flatnonzero(~spine)
    open_parent = (done > 0) & spine[trie.parent[done]]
    names = trie.names(np.arange(n) if merged else np.flatnonzero(spine))
    nodes = {
        "conv_id": values["least"][done],
        "depth": trie.depth[done],
        "parent_conv_id": pa.array(values["least"][trie.parent[done]], mask=open_parent | (done == 0)),
        "n_convs": convs[done],
        "n_children": children[done],
        "n_leaves": values["leaves"][done],
        "saved_tokens": values["saved"][done],
        "ends_sha256": [e or NOTHING for e in ends[done]],
        "node": pa.array([names[i] for i in done.tolist()] if merged else [None] * len(done), pa.binary()),
        "parent": pa.array([names[i] if o else None for i, o in zip(trie.parent[done].tolist(), open_parent)],
                           pa.binary()),
    }
    hanging = done[open_parent]
    add(trie.parent[hanging], {c: v[hanging] for c, v in values.items()})
    paths = []
    for path, own in [] if last else [(first, first), (final, np.setdiff1d(final, first))][:len(lengths)]:
        paths.append({
            "path": [dict(zip(("a", "b", "size"), (*trie.turn[i].tolist(), int(trie.size[i])))) for i in path[1:]],
            "loads": [{"depth": int(trie.depth[i]), "ends": ends[i], **{c: int(load[c][i]) for c in LOADS}}
                      for i in own],
        })
    return nodes, paths


def _fold(paths: DataFrame, merged: bool, last: bool) -> DataFrame:
    """Nodes that no other shard of sorted ``paths`` shares, and the spines of the shards."""

    def fold(batches):
        def results(rows):
            nodes, spines = _shard(pa.Table.from_batches(rows), merged, last)
            size = len(nodes["depth"])
            columns = [pa.array(nodes[f.name], f.type) if f.name in nodes else pa.nulls(size, f.type) for f in RESULT]
            yield from pa.Table.from_arrays(columns, schema=RESULT).to_batches(1 << 16)
            if spines:
                yield pa.RecordBatch.from_pylist([dict.fromkeys(nodes) | s for s in spines], schema=RESULT)

        held, turns, count = [], 0, 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            turns, count = turns + len(batch["path"].flatten()), count + len(batch)
            if turns >= SHARD_TURNS and count >= SHARD_PATHS and not last:
                yield from results(held)
                held, turns, count = [], 0, 0
        if held:
            yield from results(held)

    return paths.mapInArrow(fold, RESULT_DDL)


def fingerprints(members: DataFrame) -> DataFrame:
    """(a, b, ends): SHA-256 of the comma-joined conv_ids of every (a, b), in ascending order.

    A group's ids pass through one task, as such a hash needs; none are held.
    """

    def digest(batches):
        key, known = None, None
        for batch in batches:
            a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
            edges = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            out = []
            for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
                if start == stop:
                    continue
                text = ",".join(map(str, ids[start:stop].tolist())).encode()
                if key == (a[start], b[start]):
                    known.update(b"," + text)
                    continue
                if key:
                    out.append((*map(int, key), known.hexdigest()))
                key, known = (a[start], b[start]), hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 3, (pa.int64(), pa.int64(), pa.string()))],
                ["a", "b", "ends"])
        if key:
            yield pa.RecordBatch.from_pylist([{"a": int(key[0]), "b": int(key[1]), "ends": known.hexdigest()}])

    return members.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        digest, "a long, b long, ends string")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of ``paths`` (conv_id, path), where conv_id is unique and not null.

    A path lists (a, b, size) for every turn: 128 bits that stand for the turn,
    and its bytes.  Returns per node: conv_id (its smallest member), depth,
    parent_conv_id (its parent's conv_id, null for the root), n_convs,
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (bytes that storing the subtree's turns once saves) and
    ends_sha256 (of the ids of the conversations that end there).  Without
    conversations there is no node, not even the root.
    """
    spark = paths.sparkSession
    keyed = paths.withColumns({"a": F.xxhash64("path"), "b": F.xxhash64(F.lit("path"), "path")})
    distinct = keyed.groupBy("a", "b", "path").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("least"))
    zero = F.lit(0).cast("long")
    load = F.struct(F.size("path").cast("long").alias("depth"), "convs", "least", zero.alias("children"),
                    zero.alias("leaves"), zero.alias("saved"), "ends")
    todo = staged(distinct.join(fingerprints(keyed.select("a", "b", "conv_id")), ["a", "b"]).select(
        "path", F.array(load).alias("loads")), "distinct-paths")
    parts, nodes, merged, last = int(spark.conf.get("spark.sql.shuffle.partitions", "200")), None, False, False
    while not last:
        if merged:
            turns, count = todo.agg(F.sum(F.size("path")), F.count(F.lit(1))).first()
            parts = 1 + min((turns or 0) // SHARD_TURNS, count // SHARD_PATHS)
            last = parts == 1
        ordered = (todo.coalesce(1) if last else todo.repartitionByRange(parts, "path")).sortWithinPartitions("path")
        out = staged(_fold(ordered, merged, last), "trie")
        found = out.filter("path IS NULL").drop("path", "loads")
        nodes = found if nodes is None else nodes.unionByName(found)
        todo, merged = out.filter("path IS NOT NULL").select("path", "loads"), True
    shared = nodes.filter("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("_known"))
    kept = [c for c in nodes.columns if c not in ("node", "parent")]
    return nodes.filter("parent IS NULL").select(kept).unionByName(
        nodes.filter("parent IS NOT NULL").join(shared, "parent").withColumn("parent_conv_id", F.col("_known"))
        .select(kept))


def conversation_paths(conversations: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """(conv_id, path) of every conversation, its first turns taken from its family's first one.

    Conversation c starts with the first h turns of conversation c - c % family
    (all if it has fewer, none if it is absent) and goes on with its own turns
    after its first h, where h is the CRC-32 of its decimal id modulo most + 1.
    Turns follow ``turn``, null first, then their content.  A null role or text
    is empty; repeated rows are turns of their own; rows without conv_id belong
    to no conversation.  One conversation's turns, 24 bytes each, must fit into
    a task's memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    base = F.col("conv_id") - F.col("conv_id") % family
    turns = conversations.filter("conv_id IS NOT NULL").select(
        base.alias("base"), F.col("conv_id").cast("long"),
        F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), text, role).alias("b"),
                 F.octet_length(text).cast("long").alias("size")).alias("turn"))
    whole = turns.repartition("base").groupBy("base", "conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size")))
    head = F.max(F.when(F.col("conv_id") == F.col("base"), F.slice("path", 1, most))).over(Window.partitionBy("base"))
    shared = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    return (
        whole.select("base", "conv_id", path.alias("path"))
        .withColumns({"head": F.coalesce(head, F.slice("path", 1, 0)), "shared": shared})
        .select("conv_id", F.concat(
            F.slice("head", F.lit(1), F.col("shared")),
            F.slice("path", F.col("shared") + 1, F.size("path"))).alias("path"))
    )
