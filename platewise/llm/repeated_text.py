"""Removing text that occurs earlier in the corpus, by suffix sorting.

Every string of ``WINDOW`` bytes that starts earlier somewhere is a repeat.
Comparing all of them would take a suffix array of the whole corpus, so the
work is cut down without losing a repeat:

* Each window is filed under its smallest 32-gram (by hash).  Equal windows
  have the same one at the same offset, so only windows filed under a 32-gram
  that occurs again need sorting.  Neighbouring windows share their 32-gram
  and travel together, as a segment.
* Of equal segments only the first is sorted; the others are repeats.  Those
  under very common 32-grams are first compared in many separate shares.
* The remaining segments are sorted by bucket-pointer refinement: suffixes
  start in 8-gram buckets, and buckets are refined by the bucket identifiers
  8, 16, 32 ... bytes further on, each step reusing what the last one found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.staging import id_buckets, in_buckets, staged, text_tag
from platewise.llm.textops import BLOCK, Substrings, mix64, text_blocks

WINDOW, GRAM = 100, 32
NEIGHBOURS = WINDOW - GRAM + 1
# Text sorted at once, in bytes; a group under one 32-gram stays together.
SORTED_BYTES = 1 << 20
# A 32-gram with this share of all segments, or more, is spread over all tasks.
COMMON_SHARE = 1 / 1024
# Stands for a null id, which sorts first.
NO_ID = -(1 << 63)


def _segments(data: np.ndarray, offsets: np.ndarray):
    """(gram hash, segment hash, first window, gram offset, further windows) of a block."""
    if len(data) < WINDOW:
        return None
    texts = Substrings(data)
    grams = texts.grams(GRAM)
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span < NEIGHBOURS:
        step = min(span, NEIGHBOURS - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    lengths = np.diff(offsets)
    edges = np.zeros(len(data) + 1, np.int32)
    long = lengths >= WINDOW
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, offsets[1:][long] - WINDOW + 1, -1)
    windows = np.flatnonzero(np.cumsum(edges)[:len(least)])
    if not len(windows):
        return None
    gram = (least[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    turn = np.flatnonzero(gram[1:] != gram[:-1])
    first, last = windows[np.append(0, turn + 1)], windows[np.append(turn, len(windows) - 1)]
    gram = gram[np.append(0, turn + 1)]
    back, more = gram - first, last - first
    whole = texts.hashes(first, last + WINDOW) ^ mix64((back << 7 | more).astype(np.uint64))
    return grams[gram], whole, first, back, more


def _slices(texts: pa.Array):
    """(first row, start in its text, bytes, row offsets) of blocks that hold every window once."""
    for row, data, offsets in text_blocks(texts):
        for start in range(0, max(len(data) - WINDOW + 1, 1), BLOCK) if len(offsets) == 2 else [0]:
            part = data[start:start + BLOCK + WINDOW - 1] if len(offsets) == 2 else data
            yield row, start, part, np.array([0, len(part)]) if len(offsets) == 2 else offsets


def text_segments(documents: DataFrame) -> DataFrame:
    """Segments of all documents (doc, tag, text): (gram, segment, doc, place).

    ``place`` packs the text's tag, the first window's start, the 32-gram's
    offset and the number of further windows; it sorts like tag and start.
    """

    def cut(batches):
        for batch in batches:
            docs = batch["doc"].to_numpy()
            tags = batch["tag"].to_numpy().astype(np.int64)
            for row, start, data, offsets in _slices(batch["text"]):
                found = _segments(data, offsets)
                if found:
                    gram, whole, first, back, more = found
                    at = np.searchsorted(offsets, first, side="right") - 1
                    place = tags[row + at] << 48 | (start + first - offsets[at]) << 14 | back << 7 | more
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs[row + at]),
                         pa.array(place)], ["gram", "segment", "doc", "place"])

    return documents.mapInArrow(cut, "gram long, segment long, doc long, place long")


def common_grams(texts: DataFrame, share: float = COMMON_SHARE) -> DataFrame:
    """(gram): every 32-gram that files ``share`` of all segments; at most 2 / share rows.

    Such a gram has half that share in enough blocks of text to make up the
    other half, so only counts of grams that are common in a block are summed.
    """

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in _slices(batch["text"]):
                found = _segments(data, offsets)
                if found:
                    grams, counts = np.unique(found[0].view(np.int64), return_counts=True)
                    often = counts >= share / 2 * len(found[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None, *grams[often].tolist()], pa.int64()),
                         pa.array([len(found[0]), *counts[often].tolist()], pa.int64())], ["gram", "n"])

    sums = staged(texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n")), "common-grams")
    total = sums.filter("gram IS NULL").first()
    return sums.filter(F.col("gram").isNotNull() & (F.col("n") >= share / 2 * (total.n if total else 0))).select("gram")


def repeated_windows(data: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of the ``windows`` (starts in ``data``, ascending) occur at an earlier one."""
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + len(data)]
    bucket = np.full(len(data) + WINDOW, -1, np.int64)  # -1: alone in its bucket
    open_ = np.arange(len(data))
    depth = 8
    while True:
        _, found, counts = np.unique(key, return_inverse=True, return_counts=True)
        bucket[:] = -1
        shared = counts[found] > 1
        open_ = open_[shared]
        bucket[open_] = found[shared]
        if depth == 64:
            break
        open_ = open_[bucket[open_ + depth] >= 0]
        key = bucket[open_] * len(data) + bucket[open_ + depth]
        depth *= 2
    rest = WINDOW - depth
    again = np.zeros(len(windows), bool)
    some = np.flatnonzero((bucket[windows] >= 0) & (bucket[windows + rest] >= 0))
    key = bucket[windows[some]] * len(data) + bucket[windows[some] + rest]
    again[some] = True
    again[some[np.unique(key, return_index=True)[1]]] = False
    return again


def _sorted_ranges(table: pa.Table) -> pa.RecordBatch:
    """Repeated byte ranges among segments that are in order of gram, doc and place."""
    doc, place = table["doc"].to_numpy(), table["place"].to_numpy()
    copy = np.append(False, (np.diff(doc) == 0) & (np.diff(place) == 0))
    if copy.any():  # a document listed twice
        table = table.filter(pa.array(~copy))
        doc, place = doc[~copy], place[~copy]
    column = pa.concat_arrays([c.cast(pa.large_binary()) for c in table["body"].chunks])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    counts = (place & 127) + 1
    segment = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    again = np.flatnonzero(repeated_windows(data, offsets[segment] + inside))
    turn = np.flatnonzero((np.diff(again) != 1) | (np.diff(segment[again]) != 0))
    head = again[np.append(0, turn + 1)] if len(again) else again
    tail = again[np.append(turn, len(again) - 1)] if len(again) else again
    of = segment[head]
    base = place[of] >> 14 & (1 << 34) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[of]), pa.array((place[of] >> 48).astype(np.int32)), pa.array(base + inside[head]),
         pa.array(base + inside[tail] + WINDOW)], ["doc", "tag", "start", "end"])


def _refine(batches):
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size < SORTED_BYTES:
            continue
        table = pa.Table.from_batches(waiting)
        gram = table["gram"].to_numpy()
        cut = int(np.searchsorted(gram, gram[-1]))
        if cut:
            yield _sorted_ranges(table.slice(0, cut))
            waiting = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in waiting)
    if waiting:
        yield _sorted_ranges(pa.Table.from_batches(waiting))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def marked_segments(texts: DataFrame, common: DataFrame) -> DataFrame:
    """(gram, doc, place, again): segments that are, or may hold, repeats.

    ``again``: an equal segment comes earlier.  The others are the first of
    their kind and share their 32-gram with different segments.  Segments under
    ``common`` grams are compared within shares; what is first in its share, at
    most one row for each share and segment, is compared again.
    """
    same_gram = Window.partitionBy("gram", "share").orderBy("segment", "doc", "place")
    same_text = Window.partitionBy("gram", "share", "segment").orderBy("doc", "place")
    everywhere = same_gram.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dealt = F.pmod(F.xxhash64("doc", "place"), F.lit(_shuffle_partitions(texts))).cast("int")
    marks = staged(
        text_segments(texts)
        .join(F.broadcast(common.withColumn("common", F.lit(True))), "gram", "left")
        .withColumn("share", F.when(F.col("common"), dealt).otherwise(-1))
        .withColumns({"low": F.first("segment").over(everywhere), "high": F.last("segment").over(everywhere)})
        .withColumns({"n": F.row_number().over(same_text), "d": F.first("doc").over(same_text),
                      "p": F.first("place").over(same_text)})
        .withColumn("again", (F.col("d") != F.col("doc")) | (F.col("p") != F.col("place")))
        .filter("again OR (n = 1 AND (common OR low != high))")
        .select("gram", "doc", "place", "again", F.when(F.col("common") & ~F.col("again"), F.col("segment")).alias("segment")),
        "repeated-segments")
    open_ = marks.filter("segment IS NOT NULL")
    mixed = open_.groupBy("gram").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).filter("low != high")
    first = F.first(F.struct("doc", "place")).over(Window.partitionBy("gram", "segment").orderBy("doc", "place"))
    closed = staged(
        open_.withColumn("again", first != F.struct("doc", "place"))
        .join(F.broadcast(mixed.select("gram", F.lit(True).alias("mixed"))), "gram", "left")
        .filter("again OR mixed").select("gram", "doc", "place", "again"),
        "common-segments")
    return marks.filter("segment IS NULL").drop("segment").union(closed)


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(doc, tag, ranges): the repeated byte ranges of every text that has some."""
    marks = marked_segments(texts, common_grams(texts))
    start = F.shiftright("place", 14).bitwiseAND(F.lit((1 << 34) - 1))
    length = F.col("place").bitwiseAND(F.lit(127)) + WINDOW
    tag = F.shiftright("place", 48).cast("int")
    whole = marks.filter("again").select("doc", tag.alias("tag"), start.alias("start"), (start + length).alias("end"))
    unsure = marks.filter("NOT again").drop("again").withColumn("tag", tag)
    bodies = in_buckets(texts, "doc", id_buckets(unsure, "doc")).select(
        "doc", "tag", F.col("text").cast("binary").alias("body"))
    segments = unsure.join(bodies, ["doc", "tag"]).select(
        "gram", "doc", "place", F.substring("body", (start + 1).cast("int"), length.cast("int")).alias("body"))
    parts = _shuffle_partitions(texts)
    partly = (
        segments.repartition(parts, "gram").sortWithinPartitions("gram", "doc", "place")
        .mapInArrow(_refine, "doc long, tag int, start long, end long")
    )
    return whole.union(partly).groupBy("doc", "tag").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def _cut(batches):
    for batch in batches:
        removed, spans, kept = [], [], []
        for body, ranges in zip(batch["body"].to_pylist(), batch["ranges"].to_pylist()):
            end, gone, count, parts = 0, 0, 0, []
            for r in sorted(ranges, key=lambda r: r["start"]):
                if r["start"] > end or not count:
                    parts.append(body[end:r["start"]])
                    count, end = count + 1, r["start"]
                gone += max(0, r["end"] - end)
                end = max(end, r["end"])
            parts.append(body[end:])
            removed.append(gone)
            spans.append(count)
            kept.append(b"".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch["document"], batch["n_bytes"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())], ["document", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that starts earlier.

    Earlier means a smaller doc_id (null first), or an earlier start in the
    same document.  Strings are judged on the input and never span documents.
    Returns ``document`` (the input row), n_bytes, n_removed, n_spans (runs of
    removed bytes) and ``kept`` (the bytes left).  Null and short texts stay as
    they are.  Texts that share an id count as documents of their own, in the
    order of a hash of the text; rows repeated whole are one document and are
    all cut like it.
    """
    rows = documents.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), text_tag(F.col("text")).alias("tag"), "text",
        F.struct("*").alias("document"))
    ranges = staged(repeated_ranges(rows.select("doc", "tag", "text")), "repeated-ranges")
    buckets = id_buckets(ranges, "doc")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    body = F.coalesce("text", F.lit("")).cast("binary")
    untouched = [F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), body.alias("kept")]
    clean = in_buckets(rows, "doc", buckets, "left_anti").select("document", size, *untouched)
    found = in_buckets(rows, "doc", buckets).join(ranges, ["doc", "tag"], "left")
    cut = found.filter("ranges IS NOT NULL").select("document", size, body.alias("body"), "ranges")
    cut = cut.mapInArrow(_cut, clean.schema)
    return clean.unionByName(found.filter("ranges IS NULL").select("document", size, *untouched)).unionByName(cut)
