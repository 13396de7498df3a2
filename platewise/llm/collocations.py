"""Phrases whose words occur together more than apart.

Texts are dealt into shards by language.  Each shard's words are indexed by
their Burrows-Wheeler transform, forwards and backwards: a phrase is a pair of
intervals, and the words before (or after) it are found by counting symbols in
one interval, which also gives the longer phrases' intervals on both sides.
Counts of shards are added up.

A phrase is frequent only if all its words and word pairs are.  Frequent words
and pairs are passed on as bits of a hash table of fixed size, so shards list
few others; what they list too much is dropped once counts are summed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.staging import staged

LONGEST = 4
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
# Words in one shard, and bytes split into words at once.
SHARD = 1 << 19
BLOCK = 1 << 18
# Words that a worker keeps the ids of.
CACHED_WORDS = 1 << 20
FILTER_BITS = 1 << 26
PART_BITS = 1 << 15

_TOKEN = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]+")
_BREAKS = frozenset(b".,;:!?\n\v\f\r")
_GAP = re.compile(rb"[ \t\n-\r]")


class WordIds(dict):
    """Ids of one language's words, as Spark's xxhash64(lang, word); 0 for breaks and rare words."""

    def __init__(self, lang: str, frequent: np.ndarray):
        from xxhash import xxh64_intdigest

        super().__init__()
        self.hash, self.frequent = xxh64_intdigest, frequent
        self.seed = xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, token: bytes) -> int:
        if token[0] in _BREAKS:
            word = 0
        else:
            word = self.hash(token, self.seed)
            bit = word & (FILTER_BITS - 1)
            word = word if self.frequent[bit >> 3] >> (bit & 7) & 1 else 0
        self[token] = word
        return word


def _blocks(texts: list[bytes | None]):
    """Texts joined by line ends, in blocks that end between words."""
    held, size = [], 0
    for text in texts:
        start = 0
        while text and len(text) - start > BLOCK:
            gap = _GAP.search(text, start + BLOCK)
            stop = gap.end() if gap else len(text)
            yield b"\n".join([*held, text[start:stop]])
            held, size, start = [], 0, stop
            if stop < len(text) and text[stop - 1] in b" \t":
                continue
        held.append((text or b"")[start:])
        size += len(held[-1])
        if size > BLOCK:
            yield b"\n".join([*held, b""])
            held, size = [], 0
    yield b"\n".join([*held, b""])


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` by the symbols from there on, LONGEST at most and none after a 0."""
    after = np.where(text == 0, 0, np.append(text[1:], 0))
    pairs = np.unique(text << 32 | after, return_inverse=True)[1]
    return np.argsort(pairs << 32 | np.where(after == 0, 0, np.append(pairs[2:], [0, 0])), kind="stable")


def _transform(text: np.ndarray) -> np.ndarray:
    """The symbol before every place, in suffix order; LONGEST symbols suffice to tell phrases apart."""
    return text[_suffix_order(text) - 1].astype(np.int32)


class Strand:
    """A transformed text in which the symbols before an interval can be counted."""

    def __init__(self, transform: np.ndarray):
        self.symbols = transform.astype(np.int64)
        order = np.argsort(transform, kind="stable")
        self.places = self.symbols[order] << 32 | order

    def first(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many suffixes precede those of ``symbol`` followed by what starts at ``place``."""
        return np.searchsorted(self.places, symbol << 32 | place)

    def extend(self, start: np.ndarray, size: np.ndarray, other: np.ndarray):
        """All phrases that one more symbol makes of intervals.

        Returns (which interval, symbol, start here, size, start on the other strand).
        """
        row = np.repeat(np.arange(len(start)), size)
        place = np.arange(len(row)) + (start - np.cumsum(size) + size)[row]
        pairs, counts = np.unique(row << 32 | self.symbols[place], return_counts=True)
        row, symbol = pairs >> 32, pairs & 0xFFFFFFFF
        smaller = np.cumsum(counts) - counts
        smaller -= smaller[np.searchsorted(row, row)]
        found = np.flatnonzero(symbol)
        row, symbol, counts = row[found], symbol[found], counts[found]
        return row, symbol, self.first(symbol, start[row]), counts, other[row] + smaller[found]


class PhraseIndex:
    """Both strands of a shard, a sequence of word ids that starts and ends with 0."""

    def __init__(self, text: np.ndarray):
        self.words, self.text = np.unique(text, return_inverse=True)
        self.before = Strand(_transform(self.text))

    def singles(self):
        """Phrases of one symbol: (symbols, start before, size, start after)."""
        symbols = np.arange(1, len(self.words))
        start = self.before.first(symbols, np.zeros(len(symbols), np.int64))
        size = self.before.first(symbols + 1, np.zeros(len(symbols), np.int64)) - start
        return symbols[:, None], start, size, start

    def wider(self, phrases, strand: Strand, left: bool, keep=None):
        """Phrases with one more word on the left or on the right, if ``keep`` says so of the new pair."""
        symbols, start, size, other = phrases
        if not left:
            start, other = other, start
        row, new, start, size, other = strand.extend(start, size, other)
        symbols = symbols[row]
        if keep is not None:
            pair = (new, symbols[:, 0]) if left else (symbols[:, -1], new)
            kept = keep(*(self.words[s] for s in pair))
            symbols, new, start, size, other = symbols[kept], new[kept], start[kept], size[kept], other[kept]
        symbols = np.column_stack([new, symbols] if left else [symbols, new])
        return (symbols, start, size, other) if left else (symbols, other, size, start)

    def pairs(self):
        return self.wider(self.singles(), self.before, True)

    def longer(self, frequent: np.ndarray):
        """Phrases of three and four words all of whose pairs may be frequent."""

        def keep(a, b):
            bit = ((a ^ (b >> np.uint64(7))) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            return (frequent[bit >> 3] >> (bit & 7) & 1).astype(bool)

        pairs = self.wider(self.singles(), self.before, True, keep)
        threes = self.wider(pairs, self.before, True, keep)
        yield threes
        yield self.wider(threes, Strand(_transform(self.text[::-1].copy())), False, keep)


def _bit_table(keys: DataFrame, bit) -> np.ndarray:
    """FILTER_BITS bits, set where ``bit`` of a row says so: 8 MB, however many rows there are."""
    parts = keys.select(F.shiftright(bit, 15).alias("part"), (bit % PART_BITS).alias("bit")).groupBy("part").agg(
        F.expr("bitmap_construct_agg(bit)").alias("bits")).collect()
    table = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part in parts:
        table[part.part] = np.frombuffer(part.bits, np.uint8)
    return table.ravel()


def _shards(batches, frequent: np.ndarray):
    """(word ids, ids that the shard before ended with) of every shard of the texts in ``batches``.

    A language's next shard starts with the last words of the one before, so
    that no phrase is lost between them.
    """
    ids: dict[str, WordIds] = {}
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}

    def shard(lang):
        again = held[lang][0]
        text = np.concatenate(held[lang])
        held[lang], sizes[lang] = [text[1 - LONGEST:]], 0
        text = np.concatenate([np.zeros(1, np.uint64), text, np.zeros(1, np.uint64)])
        return text[(text != 0) | np.append(True, text[:-1] != 0)], again

    for batch in batches:
        langs = batch["lang"].to_pylist()
        for lang in dict.fromkeys(langs):
            known = ids.get(lang)
            if known is None or len(known) > CACHED_WORDS:
                known = ids[lang] = WordIds(lang, frequent)
            rows = batch["text"].filter(pa.array([x == lang for x in langs])).cast(pa.binary())
            for block in _blocks(rows.to_pylist()):
                tokens = _TOKEN.findall(block.lower())
                held.setdefault(lang, [np.zeros(0, np.uint64)]).append(
                    np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens)))
                sizes[lang] = sizes.get(lang, 0) + len(tokens)
                if sizes[lang] >= SHARD:
                    yield shard(lang)
    for lang in [x for x in held if sizes[x]]:
        yield shard(lang)


def _phrases(texts: DataFrame, frequent: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """Counts of phrases of ``frequent`` words, summed over shards: pairs, or longer ones made of ``pairs``."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, pairs))

    def rows(phrases, size):
        columns = [phrases[:, k].view(np.int64) if k < phrases.shape[1] else np.zeros(len(size), np.int64)
                   for k in range(LONGEST)]
        for start in range(0, len(size), 1 << 16):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[start:start + (1 << 16)]) for c in (*columns, size)], [*WORDS, "a"])

    def count(batches):
        frequent, pairs = shared.value
        for text, again in _shards(batches, frequent):
            index = PhraseIndex(text)
            for symbols, _, size, _ in [index.pairs()] if pairs is None else index.longer(pairs):
                yield from rows(index.words[symbols], size)
            # The shard before has counted these phrases already.
            for n in [2] if pairs is None else range(3, LONGEST):
                twice = [again[k:k + n] for k in range(len(again) - n + 1) if again[k:k + n].all()]
                yield from rows(np.array(twice, np.uint64).reshape(-1, n), np.full(len(twice), -1))

    counts = texts.mapInArrow(count, ", ".join(f"{w} long" for w in WORDS) + ", a long")
    return counts.groupBy(*WORDS).agg(F.sum("a").alias("a"))


def _part(start: int, stop: int) -> F.Column:
    """Words ``start`` to ``stop`` of a phrase as a phrase of their own."""
    words = [F.col(w) for w in WORDS[start:stop]]
    return F.struct(*(c.alias(w) for c, w in zip(words + [F.lit(0).cast("long")] * LONGEST, WORDS)))


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their worst cut (a, l, r, score), without those that mostly occur inside a longer one."""
    length = sum(F.when(F.col(w) != 0, 1).otherwise(0) for w in WORDS)
    phrases = phrases.withColumn("size", length)
    whole = _part(0, LONGEST)
    counts = phrases.select(whole.alias("part"), "a").unionByName(
        words.select(F.col("id").alias("w1"), *(F.lit(0).cast("long").alias(w) for w in WORDS[1:]), "a")
        .select(whole.alias("part"), "a"))
    cuts = F.filter(F.array(*(
        F.when(F.col("size") == n, F.struct(F.lit(k).alias("k"), _part(0, k).alias("left"), _part(k, n).alias("right")))
        for n in range(2, LONGEST + 1) for k in range(1, n))), lambda c: c.isNotNull())
    cut = phrases.select(whole.alias("phrase"), "a", F.explode(cuts).alias("cut")).select("phrase", "a", "cut.*")
    sums = cut.join(counts.select(F.col("part").alias("left"), F.col("a").alias("l")), "left").join(
        counts.select(F.col("part").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000BD DIV CAST(l + r AS DECIMAL(20, 0))").cast("long")
    worst = sums.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.array(*(F.when(F.col("size") == n, F.array(_part(0, n - 1), _part(1, n))) for n in range(3, LONGEST + 1)))
    covered = phrases.filter("size > 2").select(
        "a", F.explode(F.flatten(F.filter(inner, lambda p: p.isNotNull()))).alias("phrase")
    ).groupBy("phrase").agg(F.max("a").alias("longer"))
    return worst.join(covered, "phrase", "left").filter("longer IS NULL OR 5 * longer < 4 * a").select(
        "phrase.*", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Texts are lower-cased (A-Z), split into pieces at ``.,;:!?`` and line ends,
    and those into words at spaces and tabs; a phrase lies within a piece.  Its
    score is 2,000,000 a / (l + r), rounded down: a counts the phrase, l and r
    the parts of the cut for which this is lowest.  Phrases that occur fewer
    than ``least`` times are left out, and so are those of whose occurrences a
    longer such phrase covers 80% or more.  Returns lang, rank, phrase, a, l,
    r, n (all words of the language) and score; higher scores come first, then
    higher counts, then the phrase in byte order.

    A null text is empty, a null lang is ``und``, repeated rows count each
    time, other columns are ignored, and without phrases there are no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counts = staged(
        texts.select("lang", F.explode(F.split("text", "[ \t.,;:!?\n-\r]+")).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("a"))
        .groupBy("lang", F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("a").alias("a"))
        .filter("word != ''"), "words")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    words = counts.filter(F.col("a") >= least).withColumn("id", F.xxhash64("lang", "word"))

    frequent = _bit_table(words, F.col("id").bitwiseAND(FILTER_BITS - 1))
    pairs = staged(_phrases(texts, frequent).filter(F.col("a") >= least), "word-pairs")
    pair_bit = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 7)).bitwiseAND(FILTER_BITS - 1)
    longer = staged(_phrases(texts, frequent, _bit_table(pairs, pair_bit)).filter(F.col("a") >= least), "long-phrases")
    scored = _scored(pairs.unionByName(longer), words)

    def named(phrases, k, *more):
        return phrases.join(words.select(F.col("id").alias(WORDS[k]), F.col("word").alias(f"word{k}"), *more),
                            WORDS[k], "left")

    order = [F.desc("score"), F.desc("a")]
    best = named(scored, 0, "lang").withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
    best = best.filter(F.col("rank") <= top)
    for k in range(1, LONGEST):
        best = named(best, k)
    phrase = F.concat_ws(" ", *(f"word{k}" for k in range(LONGEST)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (
        best.withColumn("phrase", phrase).withColumn("rank", place).filter(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
