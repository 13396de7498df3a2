"""A hidden Markov language model over words.

Latent states emit word classes: a frequent word is a class of its own, other
words are classed by their last two bytes, and a class emits its words by
their counts.  States are trained with Baum-Welch; expected counts are summed
over partitions.  A text's probability is the exact scaled forward recursion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.staging import staged
from platewise.llm.textops import LOWER, Substrings, text_blocks, word_spans

# Classes of single words and of endings; words whose counts every task holds.
OWN_CLASS, ENDINGS, KNOWN = 1 << 14, 1 << 10, 1 << 18
CLASSES = OWN_CLASS + ENDINGS
END = -1  # stands for the end of a text among word hashes
# Texts are trained in parts of SPAN tokens, each read with the LEAD tokens around it.
SPAN, LEAD = 64, 16
WIDTH = SPAN + 2 * LEAD
PASSAGE = 512  # tokens of a passage that the first states are fitted to
SLICES = 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending, row) of every lower-cased word and of one end per row, in order."""
    data = LOWER[data]
    start, end, row = word_spans(data, offsets)
    n = len(offsets) - 1
    words = Substrings(data).hashes(start, end).view(np.int64) if len(start) else np.zeros(0, np.int64)
    last = data[end - 1].astype(np.int64)
    ending = (last * 31 + np.where(end - start > 1, data[np.maximum(end - 2, 0)], 0)) % (ENDINGS - 1) \
        if len(start) else last
    at = np.searchsorted(row, np.arange(n), side="right")
    return np.insert(words, at, END), np.insert(ending, at, ENDINGS - 1), np.insert(row, at, np.arange(n))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, ending, n): how often every word, and the end, occurs."""

    def run(batches):
        def merged(parts):
            words, ends, counts = (np.concatenate(x) for x in zip(*parts))
            one, first, back = np.unique(words, return_index=True, return_inverse=True)
            return one, ends[first], np.bincount(back, counts).astype(np.int64)

        parts, size = [], 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                words, ending, _ = _words(data, offsets)
                parts.append(merged([(words, ending, np.ones(len(words), np.int64))]))
                size += len(parts[-1][0])
                if size > 2_000_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, merged(parts))], ["word", "ending", "n"])
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged(parts))], ["word", "ending", "n"])

    return documents.select("text").mapInArrow(run, "word long, ending long, n long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _coded(known: tuple, spare: np.ndarray):
    """Texts as class sequences, with the words whose counts must be looked up."""

    def run(batches):
        from pyspark import TaskContext

        words, counts, classes = known.value
        number = TaskContext.get().partitionId() << 40
        schema = pa.schema([
            ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("classes", pa.binary()),
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("inner", pa.float64()),
            ("word", pa.int64()), ("times", pa.int64())])
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                n = len(offsets) - 1
                token, ending, row = _words(data, offsets)
                at = np.minimum(np.searchsorted(words, token), len(words) - 1)
                hit = words[at] == token
                code = np.where(hit & (classes[at] >= 0), classes[at], OWN_CLASS + ending)
                count = np.where(hit, counts[at], 0)
                inner = np.where(code >= OWN_CLASS, -spare[np.maximum(code - OWN_CLASS, 0)], -np.log10(count + 1.0))
                lengths = np.bincount(row, minlength=n)
                texts = [c.tobytes() for c in np.split(code.astype("<u2"), np.cumsum(lengths)[:-1])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(number + np.arange(n)), batch["doc_id"].slice(first, n), batch["held_out"].slice(first, n),
                    pa.array(texts, pa.binary()), pa.array(lengths),
                    pa.array(np.bincount(row, hit, n).astype(np.int64)),
                    pa.array(np.bincount(row, np.log10(count + 1.0), n)), pa.array(np.bincount(row, inner, n)),
                    pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], schema=schema)
                rest = np.unique(np.column_stack([row[~hit], token[~hit]]), axis=0, return_counts=True) \
                    if (~hit).any() else None
                if rest:
                    pairs, times = rest
                    m = len(times)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(number + pairs[:, 0]), *(pa.nulls(m, schema.field(i).type) for i in range(1, 8)),
                        pa.array(pairs[:, 1].copy()), pa.array(times)], schema=schema)
                number += n

    return run


class MarkovModel:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def random(cls, states: int, prior: np.ndarray, seed: int) -> "MarkovModel":
        random = np.random.default_rng(seed)
        emit = prior * np.exp(random.normal(0, 1, (states, len(prior))))
        move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    def expected(self, spans: np.ndarray) -> list[np.ndarray]:
        """Expected starts, moves and emissions of the inner SPAN tokens of every row.

        The tokens around them settle the state at either edge, so that parts of
        a text add up to the counts of the whole.  Rows hold WIDTH classes;
        CLASSES stands for nothing, before a text's first token and after its last.
        """
        k = len(self.start)
        table = np.vstack([self.emit.T, np.ones(k)]).astype(np.float32)
        move, start = self.move.astype(np.float32), self.start.astype(np.float32)
        out = [np.zeros(k), np.zeros((k, k)), np.zeros((k, CLASSES + 1))]
        for x in np.array_split(spans, -(-len(spans) // 4096) or 1):
            x = np.ascontiguousarray(x.T)
            opens = x[LEAD - 1] == CLASSES
            forward, scale = np.empty((*x.shape, k), np.float32), np.empty((*x.shape, 1), np.float32)
            for t in range(WIDTH):
                before = forward[t - 1] @ move if t else np.full(forward.shape[1:], 1 / k, np.float32)
                if t <= LEAD:
                    before[opens] = start
                now = table[x[t]] * before
                scale[t] = now.sum(axis=1, keepdims=True)
                forward[t] = now / scale[t]
            back = np.ones(forward.shape[1:], np.float32)
            for t in range(WIDTH - 1, LEAD - 1, -1):
                weight = table[x[t]] * back / scale[t]
                if t < LEAD + SPAN:
                    real = ((x[t] < CLASSES) & (x[t - 1] < CLASSES))[:, None]
                    out[1] += (forward[t - 1] * real).T @ weight
                    forward[t] *= back
                back = weight @ move.T
            inner = slice(LEAD, LEAD + SPAN)
            out[0] += forward[LEAD][opens].sum(axis=0)
            flat, shares = x[inner].ravel(), forward[inner].reshape(-1, k)
            for state in range(k):
                out[2][state] += np.bincount(flat, shares[:, state], CLASSES + 1)
        out[1] *= self.move
        return out

    def fitted(self, starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, prior: np.ndarray) -> "MarkovModel":
        """The next model from expected counts; ``prior`` counts as 50 tokens a state."""
        start, move, emit = starts + 1, moves + 0.1, emissions[:, :CLASSES] + 50 * prior
        return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True),
                           emit / emit.sum(axis=1, keepdims=True))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of every class sequence."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        codes = np.concatenate([texts[i] for i in order]).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        table, total = np.ascontiguousarray(self.emit.T), np.zeros(len(texts))
        now = None
        for t in range(int(lengths[0])):
            live = int(np.searchsorted(-lengths, -t, side="left"))
            now = table[codes[begins[:live] + t]] * (self.start if now is None else now[:live] @ self.move)
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:live] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _spans(classes: list[bytes]) -> np.ndarray:
    """Sequences as rows of SPAN classes with LEAD more on either side; CLASSES fills up."""
    parts = [np.frombuffer(c, "<u2") for c in classes]
    rows = np.array([-(-len(p) // SPAN) for p in parts])
    sizes = rows * SPAN + 2 * LEAD
    begins = np.cumsum(sizes) - sizes
    flat = np.full(int(sizes.sum()), CLASSES, np.int64)
    for begin, part in zip(begins, parts):
        flat[begin + LEAD:begin + LEAD + len(part)] = part
    number = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    return flat[(np.repeat(begins, rows) + number * SPAN)[:, None] + np.arange(WIDTH)]


def _common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, KNOWN at most, most frequent first.

    Words of about the same frequency are taken together or not at all, so that
    no more than these words reach the driver.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    least, room = None, KNOWN
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        room -= r.words
        if room < 0:
            break
        least = r.level
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    top = counts.filter(level >= least).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    return top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def _passages(texts: DataFrame, wanted: int) -> list[bytes]:
    """About ``wanted`` passages of up to PASSAGE tokens, from anywhere in as many texts."""
    share = min(1.0, wanted / max(1, texts.count()))
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.ceil(F.col("n_tokens") / PASSAGE))
    chosen = texts.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30))).select(
        F.substring("classes", (part * 2 * PASSAGE + 1).cast("int"), F.lit(2 * PASSAGE)).alias("classes"), "row")
    return [bytes(r.classes) for r in sorted(chosen.collect(), key=lambda r: r.row)]


def _expected_counts(coded: DataFrame, model: MarkovModel) -> list[np.ndarray]:
    """Baum-Welch counts over all rows, summed slice by slice on the executors."""
    shared = coded.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)

    def expect(batches):
        total = None
        for batch in batches:
            for begin in range(0, len(batch), 500):
                found = shared.value.expected(_spans(batch["classes"].slice(begin, 500).to_pylist()))
                found = np.concatenate([f.ravel() for f in found])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([p.tobytes() for p in np.array_split(total, SLICES)])],
                ["slice", "counts"])

    def add(batches):
        total = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
            ["slice", "counts"])

    schema = "slice int, counts binary"
    rows = coded.select("classes").mapInArrow(expect, schema).repartition("slice").mapInArrow(add, schema).collect()
    flat = np.concatenate([np.frombuffer(r.counts) for r in sorted(rows, key=lambda r: r.slice)])
    return [flat[:states], flat[states:states + states**2].reshape(states, states),
            flat[states + states**2:].reshape(states, CLASSES + 1)]


def score_texts(documents: DataFrame, states: int = 8, rounds: int = 3, warm_up: int = 1000, seed: int = 3) -> DataFrame:
    """log10 probability of every text under a model of the texts outside ``held_out``.

    ``documents`` has doc_id, text and the boolean held_out.  States start
    from about ``warm_up`` passages and are then trained on all for ``rounds``
    rounds.  Returns doc_id, held_out, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (the same of single
    words with add-one smoothing) and score.  Null and empty texts are an end
    alone.  Rows that repeat an id are scored one by one.  Without training
    texts every word is unknown.
    """
    spark = documents.sparkSession
    counts = staged(count_words(documents.filter("NOT held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    word, n = _common_words(counts)
    own = np.where(np.arange(len(word)) < OWN_CLASS, np.arange(len(word)), -1)
    singles = spark.createDataFrame([(int(w),) for w in word[:OWN_CLASS]], "word long")
    tail = np.zeros((ENDINGS, 2))
    for r in counts.join(singles, "word", "left_anti").groupBy("ending").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tail[r.ending] = r.n, r.v
    prior = np.concatenate([np.zeros(OWN_CLASS), tail[:, 0]]) + 1.0
    prior[:min(len(n), OWN_CLASS)] += n[:OWN_CLASS]
    prior /= prior.sum()
    order = np.argsort(word)
    if not len(word):
        word, n, own, order = np.array([END - 1]), np.array([0]), np.array([-1]), np.array([0])
    known = spark.sparkContext.broadcast((word[order], n[order], own[order]))
    coded = staged(documents.select("doc_id", "text", "held_out").mapInArrow(
        _coded(known, np.log10(tail.sum(axis=1) + 1)),
        "row long, doc_id long, held_out boolean, classes binary, n_tokens long, n_known long, logs double, "
        "inner double, word long, times long"), "coded-texts")
    texts = coded.filter("classes IS NOT NULL")
    training = texts.filter("NOT held_out")

    model = MarkovModel.random(states, prior, seed)
    sample = _passages(training, warm_up)
    if sample:
        spans = _spans(sample)
        for _ in range(20):
            model = model.fitted(*model.expected(spans), prior)
        for _ in range(rounds):
            model = model.fitted(*_expected_counts(training, model), prior)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            if len(batch):
                logs = shared.value.log10([np.frombuffer(c, "<u2") for c in batch["classes"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.drop_columns(["classes"]).columns, pa.array(logs)],
                                                 [*batch.drop_columns(["classes"]).schema.names, "forward"])

    scored = texts.select("row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "inner", "classes").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, inner double, forward double")
    looked_up = coded.filter("classes IS NULL").select("row", "word", "times").join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("tail"))
    tail_logs = F.coalesce("tail", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + tail_logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("forward") + F.col("logs") + F.col("inner") + tail_logs).alias("score"))
