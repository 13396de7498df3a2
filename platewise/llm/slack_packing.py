"""Packing documents into short training sequences without padding.

Documents may be cut, so only whole sequences and the rests of documents need
a plan.  Rests wait in a window.  Each sequence starts with the longest rest;
the others are chosen for minimum slack: bit i of a number tells whether some
of the waiting lengths add up to i, and the steps that set these bits are
traced back to how many rests of each length the fullest sequence takes.

Every task packs the documents that it reads: nothing is shuffled, and a task
holds one window of rests, however much it reads.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.byte_tokens import byte_encoder

PLACED = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PLACED_DDL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Tokens in the window from which sequences are filled.
WINDOW = 1 << 21
# Bytes of ids in one batch of output.
OUTPUT = 1 << 22


class Window:
    """Rests of documents, by length: (ids, doc_id, start, doc_tokens)."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self.rests: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []  # the keys of rests, in order

    def add(self, rest: tuple) -> None:
        length = len(rest[0])
        if length not in self.rests:
            self.rests[length] = []
            insort(self.lengths, length)
        self.rests[length].append(rest)
        self.tokens += length

    def take(self, length: int) -> tuple:
        rest = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
            self.lengths.remove(length)
        self.tokens -= length
        return rest

    def least_slack(self, room: int) -> list[int]:
        """Waiting lengths whose sum comes closest to ``room`` from below."""
        sums, mask, steps = 1, (2 << room) - 1, []
        for length in reversed(self.lengths[:bisect_right(self.lengths, room)]):
            left, share = min(len(self.rests[length]), room // length), 1
            while left:
                share = min(share, left)
                steps.append((length, share, sums))
                sums |= sums << length * share & mask
                left, share = left - share, share * 2
            if sums >> room & 1:
                break
        at, chosen = sums.bit_length() - 1, []
        for length, share, before in reversed(steps):
            if not before >> at & 1:
                at -= length * share
                chosen += [length] * share
        return chosen

    def cut(self, length: int, size: int) -> tuple:
        """The first ``size`` ids of a rest of ``length``; what follows them waits on."""
        ids, doc_id, start, total = self.take(length)
        if size < length:
            self.add((ids[size:], doc_id, start + size, total))
        return ids[:size], doc_id, start, total

    def fill(self) -> list[tuple]:
        """One full sequence; a rest is cut only where no choice of whole ones fills it."""
        out = [self.take(self.lengths[-1])]
        room = self.capacity - len(out[0][0])
        out += [self.take(length) for length in self.least_slack(room)]
        room = self.capacity - sum(len(rest[0]) for rest in out)
        # All that still wait are longer than the room, or they would be chosen.
        return out + [self.cut(self.lengths[-1], room)] if room else out

    def last(self) -> list[tuple]:
        """A sequence as long as the largest power of two that the remaining rests fill."""
        room, out = 1 << self.tokens.bit_length() - 1, []
        while room:
            out.append(self.cut(self.lengths[-1], min(room, self.lengths[-1])))
            room -= len(out[-1][0])
        return out


def pack_windows(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens (of its
    document, with the end id), sequence_id and offset.  All sequences are
    full, but for the last few of each task, whose lengths are powers of two.
    Null and empty texts consist of the end id alone.  Rows that repeat an id
    or have none are packed as documents of their own; other columns of
    ``documents`` are ignored.
    """

    def pack(batches):
        encoder, window = byte_encoder(tokenizer), Window(capacity)
        sequence, rows, size = TaskContext.get().partitionId() << 33, [], 0

        def table():
            columns = [pa.array(c, field.type) for c, field in zip(zip(*rows), PLACED)]
            return pa.RecordBatch.from_arrays(columns, schema=PLACED)

        def place(rests):
            nonlocal sequence, size
            offset = 0
            for ids, doc_id, start, total in rests:
                rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence, size = sequence + 1, size + 4 * offset

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode(text.as_py()), end_id).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    place([(ids[start:start + capacity], doc_id, start, len(ids))])
                    if size >= OUTPUT:
                        yield table()
                        rows, size = [], 0
                if whole < len(ids):
                    window.add((ids[whole:].copy(), doc_id, whole, len(ids)))
                while window.tokens > max(WINDOW, capacity):
                    place(window.fill())
                if size >= OUTPUT:
                    yield table()
                    rows, size = [], 0
        while window.tokens:
            place(window.fill() if window.tokens >= capacity else window.last())
            if size >= OUTPUT:
                yield table()
                rows, size = [], 0
        if rows:
            yield table()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PLACED_DDL)
