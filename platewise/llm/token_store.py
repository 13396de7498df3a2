"""Raw token files with keyed access.

Each shard is a pair of files: ``.ids`` holds the ids of its documents, one
after the other, as little-endian integers of 2 or 4 bytes; ``.idx`` maps a
document's key to its place there.  The map is a minimal perfect hash: keys
are hashed into bit arrays level by level, a key that is alone at its bit
stays there, the others go on to the next level, and the rank of a key's bit is
its slot.  A slot stores a fingerprint, so foreign keys are told apart.
"""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.staging import staged
from platewise.llm.textops import mix64
from platewise.llm.tokens import text_encoder
from platewise.session import new_work_dir

SLOT = np.dtype([("print", "<u4"), ("length", "<u4"), ("offset", "<u8")])


def open_store(path: str):
    """(file system, path inside it) for a path or URI that all executors share."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def document_keys(doc_ids: np.ndarray, missing: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """64-bit keys of documents: their id (or its absence) and which copy of that id they are."""
    ids = np.where(missing, 0, doc_ids).astype(np.int64).view(np.uint64)
    return mix64(mix64(ids) ^ (copies.astype(np.uint64) << np.uint64(1)) ^ missing.astype(np.uint64))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # one array of 64-bit words each
        self.before = []
        total = 0
        for words in levels:
            counts = np.bitwise_count(words).astype(np.int64)
            self.before.append(total + np.cumsum(counts) - counts)
            total += int(counts.sum())

    @staticmethod
    def _bits(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mix64(keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(64 * words)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            words = len(keys) // 32 + 1
            bits = cls._bits(keys, len(levels), words)
            at, counts = np.unique(bits, return_counts=True)
            alone = at[counts == 1]
            level = np.zeros(words, np.uint64)
            np.bitwise_or.at(level, (alone >> np.uint64(6)).astype(np.int64), np.uint64(1) << (alone & np.uint64(63)))
            levels.append(level)
            keys = keys[~np.isin(bits, alone)]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; a foreign key gets -1 or the slot of another key."""
        out = np.full(len(keys), -1, np.int64)
        todo = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            bits = self._bits(keys[todo], level, len(words))
            word, bit = (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))
            hit = (words[word] & bit) != 0
            out[todo[hit]] = before[word[hit]] + np.bitwise_count(words[word[hit]] & (bit[hit] - np.uint64(1)))
            todo = todo[~hit]
        return out


def index_bytes(keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """An ``.idx`` file: id width, levels of the hash, then the slots."""
    table = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT)
    at = table.slots(keys)
    slots["print"][at], slots["offset"][at], slots["length"][at] = keys >> np.uint64(32), offsets, lengths
    out = io.BytesIO()
    np.save(out, np.array([width, *map(len, table.levels)]))
    np.save(out, np.concatenate([np.zeros(0, np.uint64), *table.levels]))
    np.save(out, slots)
    return out.getvalue()


class ShardReader:
    """Keyed access to one shard."""

    def __init__(self, path: str):
        files, inner = open_store(path)
        with files.open_input_file(inner + ".idx") as f:
            raw = io.BytesIO(f.read())
        head, words, self.slots = np.load(raw), np.load(raw), np.load(raw)
        self.width = int(head[0])
        self.table = PerfectHash(np.split(words, np.cumsum(head[1:])[:-1]) if len(head) > 1 else [])
        self.ids = files.open_input_file(inner + ".ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 where the shard does not hold it."""
        at = self.table.slots(keys)
        known = at >= 0
        known[known] = self.slots["print"][at[known]] == (keys[known] >> np.uint64(32)).astype(np.uint32)
        return np.where(known, at, -1)

    def read(self, slot: int) -> np.ndarray:
        """The ids of the document in a slot."""
        place = self.slots[slot]
        raw = self.ids.read_at(int(place["length"]) * self.width, int(place["offset"]) * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")


def write_token_store(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode every document and write the store; returns its catalogue.

    Shards follow ascending doc_id (null first); an end id closes every
    document; null and empty texts are that id alone.  Rows that share an id
    are stored as copies 0, 1, ... in text order.  The catalogue has a row for
    each document (doc_id, copy, shard) and names only files of tasks that
    finished, so files that a lost task left are never read.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        documents.select("doc_id", "text").repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    )

    def write(batches):
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        width = encoder.dtype.itemsize
        number = TaskContext.get().partitionId()
        name = f"{folder}/{number:06d}-{uuid.uuid4().hex[:12]}"
        files, inner = open_store(name)
        files.create_dir(inner.rpartition("/")[0], recursive=True)
        keys, lengths, last, copy = [], [], (), 0
        with files.open_output_stream(inner + ".ids") as out:
            for batch in batches:
                copies = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encoder.encode(text.as_py()) + end
                    out.write(ids)
                    lengths.append(len(ids) // width)
                    copy = copy + 1 if last == (doc_id,) else 0
                    last = (doc_id,)
                    copies.append(copy)
                ids = batch["doc_id"]
                missing = np.asarray(ids.is_null())
                keys.append(document_keys(ids.fill_null(0).to_numpy(), missing, np.array(copies, np.int64)))
                n = len(copies)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(copies, pa.int64()), pa.array([number] * n, pa.int32()), pa.array([name] * n)],
                    ["doc_id", "copy", "number", "shard"])
        lengths = np.array(lengths, np.uint64)
        with files.open_output_stream(inner + ".idx") as out:
            out.write(index_bytes(np.concatenate([np.zeros(0, np.uint64), *keys]),
                                  np.cumsum(lengths) - lengths, lengths, width))

    return staged(ordered.mapInArrow(write, "doc_id long, copy long, number int, shard string"), "token-catalogue")


def read_token_store(catalogue: DataFrame) -> DataFrame:
    """Look every catalogued document up by key and read its ids back.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """

    def read(batches):
        path, reader = None, None
        for batch in batches:
            shards = batch["shard"].to_pylist()
            ids = batch["doc_id"]
            keys = document_keys(ids.fill_null(0).to_numpy(), np.asarray(ids.is_null()), batch["copy"].to_numpy())
            out = np.zeros((3, len(shards)), np.int64)
            for shard in dict.fromkeys(shards):
                if shard != path:
                    path, reader = shard, ShardReader(shard)
                rows = np.flatnonzero([s == shard for s in shards])
                slots = reader.find(keys[rows])
                if (slots < 0).any():
                    raise KeyError(f"{shard} lacks a catalogued document")
                out[0, rows], out[1, rows] = reader.slots["offset"][slots], reader.slots["length"][slots]
                out[2, rows] = [zlib.crc32(reader.read(s).tobytes()) for s in slots]
            yield pa.RecordBatch.from_arrays(
                [ids, batch["number"], *map(pa.array, out)], ["doc_id", "number", "offset", "n_tokens", "ids_crc32"])

    found = staged(catalogue.mapInArrow(
        read, "doc_id long, number int, offset long, n_tokens long, ids_crc32 long"), "tokens-read")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("number").agg(F.sum("n_tokens").alias("n")).select(
        "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return found.join(starts, "number").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_files(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write a store under the shared checkpoint folder and read all of it back."""
    folder = new_work_dir(documents.sparkSession, "token-store")
    return read_token_store(write_token_store(documents, tokenizer, folder))
