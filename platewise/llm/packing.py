"""Packing documents into fixed-length training sequences.

Lengths are bounded by the sequence length, so the plan is made on a histogram
of lengths, however many documents there are:

1. Large lengths, in descending order, are cut into groups of equal size and
   rounded up to their group's largest (linear grouping).
2. Full configurations of these few sizes are chosen, each led by the largest
   size left, and repeated as often as the groups allow.
3. Actual lengths replace the rounded ones; the room this frees, and all other
   room, is filled with small lengths by best fit.

Documents then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.staging import staged
from platewise.llm.tokens import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, an end id last, cut into pieces of at most ``capacity``."""

    def cut(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encoder.encode(text.as_py()), encoder.dtype)
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else [()] * 5,
                    (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Plan:
    """Places for runs of equal lengths in runs of consecutive sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens: [(first sequence, how many)]
        self.rooms: list[int] = []  # the keys of room, in order

    def free(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self.room:
                self.room[room] = []
                insort(self.rooms, room)
            self.room[room].append((first, count))

    def best_fit(self, length: int, rank: int, count: int) -> None:
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                new = -(-count // (self.capacity // length))
                self.free(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = self.rooms[at]
            first, there = self.room[room].pop()
            if not self.room[room]:
                del self.room[room]
                self.rooms.pop(at)
            fill = room // length if room == self.capacity else 1
            used = min(there, count) if fill == 1 else min(there, max(1, count // fill))
            each = min(fill, count)
            for k in range(each):
                self.places.append((length, rank + k * used, first, self.capacity - room + k * length))
            self.free(room - each * length, first, used)
            self.free(room, first + used, there - used)
            rank, count = rank + each * used, count - each * used


def _grouped(lengths: list[tuple[int, int]], groups: int) -> list[deque]:
    """Runs (length, first rank, count), longest first, in groups of equal cardinality."""
    most = -(-sum(n for _, n in lengths) // groups) or 1
    out, space = [], 0
    for length, n in lengths:
        rank = 0
        while rank < n:
            if not space:
                out.append(deque())
                space = most
            take = min(space, n - rank)
            out[-1].append((length, rank, take))
            rank, space = rank + take, space - take
    return out


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, with at least one of the largest left."""
    lead = next(g for g, n in enumerate(left) if n)
    space = capacity - sizes[lead]
    filled = np.zeros(space + 1, bool)
    filled[0] = True
    by = []
    for g, size in enumerate(sizes):
        used = np.where(filled, 0, -1)
        for k in range(1, min(left[g] - (g == lead), space // size) + 1):
            new = np.zeros(space + 1, bool)
            new[k * size:] = filled[:space + 1 - k * size]
            used[new & (used < 0)] = k
        by.append(used)
        filled = used >= 0
    at, counts = int(np.flatnonzero(filled)[-1]), [0] * len(sizes)
    for g in range(len(sizes) - 1, -1, -1):
        counts[g] = int(by[g][at])
        at -= counts[g] * sizes[g]
    counts[lead] += 1
    return counts


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 48, large: int = 6) -> tuple[list, int]:
    """(places, number of sequences) for ``{length: count}``.

    A place (length, first rank, first sequence, offset) holds from there on,
    rank by rank in consecutive sequences, until the next place of its length.
    Lengths over ``capacity / large`` are grouped; the rest is small.
    """
    plan = _Plan(capacity)
    down = sorted(histogram.items(), reverse=True)
    big = _grouped([x for x in down if x[0] * large > capacity], groups)
    sizes, left = [g[0][0] for g in big], [sum(r[2] for r in g) for g in big]
    while any(left):
        counts = _configuration(sizes, left, capacity)
        times = min(n // k for n, k in zip(left, counts) if k)
        slots = []
        for g, k in enumerate(counts):
            left[g] -= k * times
            for _ in range(k):
                runs, need = deque(), times
                while need:
                    length, rank, n = big[g].popleft()
                    take = min(n, need)
                    runs.append((length, rank, take))
                    if n > take:
                        big[g].appendleft((length, rank + take, n - take))
                    need -= take
                slots.append(runs)
        while slots[0]:
            run, offset = min(s[0][2] for s in slots), 0
            for s in slots:
                length, rank, n = s.popleft()
                plan.places.append((length, rank, plan.sequences, offset))
                offset += length
                if n > run:
                    s.appendleft((length, rank + run, n - run))
            plan.free(capacity - offset, plan.sequences, run)
            plan.sequences += run
    for length, n in down:
        if length * large <= capacity:
            plan.best_fit(length, 0, n)
    return sorted(plan.places), plan.sequences


def rank_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, among pieces of equal length.

    Ranks are counted within hash ranges and shifted by what lies before, so
    one very common length is spread over many tasks.
    """
    parts = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    return (
        keyed.withColumn("_row", F.row_number().over(within))
        .join(offsets, ["length", "_part"])
        .withColumn("rank", F.col("_before") + F.col("_row") - 1)
        .drop("_part", "_before", "_row")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit integers), sequence_id and offset.
    Documents longer than ``capacity`` are cut into full pieces and a rest.
    Null and empty texts consist of the end id alone.  Rows that repeat an id
    are packed as documents of their own.
    """
    pieces = staged(token_pieces(documents, tokenizer, capacity, end_id), "token-pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, _ = plan_sequences(histogram, capacity)
    table = np.array(places or [(0, 0, 0, 0)], dtype=np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((table[:, 0] << 40 | table[:, 1], table))

    def place(batches):
        keys, places = shared.value
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return rank_by_length(pieces).mapInArrow(place, PIECES + ", sequence_id long, offset long")
