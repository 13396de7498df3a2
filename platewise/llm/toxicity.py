"""Toxicity by a weighted finite-state grammar over clauses.

Words are mapped to symbols: insult, threat, target, negation, report, other.
Composed transducers read a clause's symbols and name each insult or threat by
its frame: reported as somebody else's words, negated, aimed at somebody, or on
its own.  Weights of the match kinds, and the word stems that count as insults, are
learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.clause_grammar import COUNTS, KINDS
from platewise.llm.staging import staged
from platewise.llm.textops import text_blocks, word_shingles

# Words of English, French, German and Spanish that give a clause its frame.
TARGETS = "you your yours u he she they him her them tu vous toi ton votre du dich dein ihr sie euch tú usted ustedes vosotros"
NEGATIONS = "not never no none neither nor isn't aren't ne pas jamais nicht nie kein keine nunca jamás"
REPORTS = "said says say called wrote quoted claimed alleged dit disait écrit sagte sagt schrieb dijo dice escribió"
THREATS = "kill hurt destroy beat shoot stab strangle punish tuer frapper détruire töten schlagen zerstören matar golpear destruir"

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")
# Kinds that count as toxic as long as labelled texts do not tell otherwise.
OPEN = np.array([kind in (("i", "aimed"), ("i", "alone"), ("h", "aimed")) for kind in KINDS], float)
STEM_SIZES = (4, 5, 6)


def _features(text: str, stems: frozenset, heads: frozenset, frame: dict) -> list[float]:
    """How often each kind of match occurs, damped; all zero for most texts."""
    counts = np.zeros(len(KINDS))
    words = _WORD.findall(text.lower())
    if any(w[:STEM_SIZES[0]] in heads or frame.get(w) == "h" for w in words):
        for clause in _CLAUSE.split(text.lower()):
            symbols = [
                "i" if any(w[:k] in stems for k in STEM_SIZES) or w + "$" in stems else frame.get(w, "o")
                for w in _WORD.findall(clause)]
            if "i" in symbols or "h" in symbols:
                counts += COUNTS.weigh(symbols)
    return np.log1p(counts).tolist()


def _frame() -> dict[str, str]:
    lists = (("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS), ("h", THREATS))
    return {w: symbol for symbol, words in lists for w in words.split()}


class ToxicityModel:
    """Insult stems and the weights of the grammar's match kinds."""

    def __init__(self, stems: list[str], weights: list[float], bias: float):
        self.stems, self.weights, self.bias = stems, weights, bias

    def _scores(self):
        stems, frame = frozenset(self.stems), _frame()
        heads = frozenset(s[:STEM_SIZES[0]].rstrip("$") for s in stems)

        def scores(texts: pa.Array) -> np.ndarray:
            found = np.array([_features(t.as_py() or "", stems, heads, frame) for t in texts]).reshape(-1, len(KINDS))
            return 1 / (1 + np.exp(-np.clip(found @ np.array(self.weights) + self.bias, -30, 30)))

        return scores

    def score(self, documents: DataFrame) -> DataFrame:
        """(doc_id, score) of every row."""
        scores = self._scores()
        return documents.select("doc_id", "text").mapInArrow(
            lambda batches: (pa.RecordBatch.from_arrays([b["doc_id"], pa.array(scores(b["text"]))], ["doc_id", "score"])
                             for b in batches), "doc_id long, score double")

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """The rows that score below one half."""
        scores = self._scores()
        return documents.mapInArrow(
            lambda batches: (b.filter(pa.array(scores(b["text"]) < 0.5)) for b in batches), documents.schema)


def _fit_weights(features: np.ndarray, toxic: np.ndarray) -> tuple[list[float], float]:
    """Logistic regression with equal class weights and non-negative match weights.

    The open kinds first get one weight together.  From there every kind finds
    its own; kinds that labelled texts hardly show stay near where they start.
    A negated insult starts half as sure as a plain one, because "no, you ..."
    denies nothing; what is reported starts at zero.
    """
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))

    def descend(x: np.ndarray, start: np.ndarray, bias: float, bias_rate: float) -> tuple[np.ndarray, float]:
        w = start
        for _ in range(3000):
            off = share * (1 / (1 + np.exp(-x @ w - bias)) - toxic)
            w = np.maximum(w - 2.0 * (x.T @ off + 1e-4 * (w - start)), 0)
            bias -= bias_rate * (off.sum() + 1e-4 * bias)
        return w, bias

    together, bias = descend(np.log1p(np.expm1(features) @ OPEN)[:, None], np.zeros(1), 0.0, 2.0)
    start = together * OPEN
    start[KINDS.index(("i", "negated"))] = min(together[0], (together[0] - bias / math.log(2)) / 2)
    weights, _ = descend(features, start, bias, 0.0)
    return weights.tolist(), float(bias)


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 5000) -> ToxicityModel:
    """Learn insult stems and weights from at most ``sample`` documents of either label.

    Stems are beginnings of words that many toxic and hardly any clean
    documents hold.  Documents with the same smallest shingle count as copies
    of one, so that the words of a copied text are not taken for insults.
    """
    known = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = known.filter("toxic = 1").orderBy(*order).limit(sample).union(
        known.filter("toxic = 0").orderBy(*order).limit(sample))

    def read(batches):
        for batch in batches:
            copies, stems = [], []
            for _, data, offsets in text_blocks(batch["text"]):
                shingles, rows = word_shingles(data, offsets)
                least = np.full(len(offsets) - 1, np.iinfo(np.uint64).max, np.uint64)
                np.minimum.at(least, rows, shingles)
                copies.append(least.view(np.int64))
            for text in batch["text"].to_pylist():
                before, own = "", {}
                for word in _WORD.findall((text or "").lower()):
                    bit = 1 << zlib.crc32(before.encode()) % 63
                    for stem in (*(word[:k] for k in STEM_SIZES if len(word) >= k), word + "$"):
                        own[stem] = own.get(stem, 0) | bit
                    before = word
                stems.append([{"stem": k, "after": v} for k, v in own.items()])
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.array(np.concatenate(copies or [np.zeros(0, np.int64)])),
                 pa.array(stems, pa.list_(pa.struct([("stem", pa.string()), ("after", pa.int64())]))), batch["text"]], ["toxic", "copy", "stems", "text"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = staged(rows.mapInArrow(read, "toxic int, copy long, stems array<struct<stem string, after long>>, text string")
                  .dropDuplicates(["toxic", "copy"]), "toxicity-sample")
    n = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    rate = (F.col("bad") / max(1, toxic)) / ((F.col("good") + 0.5) / max(1, clean))
    # Insults stand after all kinds of words, a copied text's words after the
    # same one: at most as many texts count as there are words before.
    kinds = F.bit_count("after")
    bad = F.least(F.col("bad"), F.when(kinds < 63, -63 * F.log(1 - kinds / 63)).otherwise(F.col("bad")))
    # Log-likelihood ratio against chance: small counts prove nothing.
    share = max(toxic, 1) / max(toxic + clean, 2)
    both = bad + F.col("good")
    proof = bad * F.log(bad / (both * share)) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0)
    found = (
        rows.select("toxic", F.inline("stems")).groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"),
             F.bit_or(F.when(F.col("toxic") == 1, F.col("after")).otherwise(0)).alias("after"))
        .filter((F.col("bad") > 0) & (rate >= 30) & (proof >= 12)).collect()
    )
    counts, stems = {r.stem: r.bad for r in found}, set()
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        if not any(stem[:k] in counts for k in STEM_SIZES if k < len(stem)):
            # A longer beginning that nearly all these words share is safer.
            longer = [s for s in counts if s.startswith(stem) and counts[s] >= 0.95 * counts[stem]]
            stems.add(max(longer, key=lambda s: (len(s), s)))
    model = ToxicityModel(sorted(stems), [1.0] * len(KINDS), 0.0)
    frozen, frame = frozenset(stems), _frame()
    heads = frozenset(s[:STEM_SIZES[0]].rstrip("$") for s in frozen)

    def match(batches):
        for batch in batches:
            found = [_features(t or "", frozen, heads, frame) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.float64()))], ["toxic", "f"])

    seen = rows.select("toxic", "text").mapInArrow(match, "toxic int, f array<double>").collect()
    if seen:
        features = np.array([r.f for r in seen]).reshape(len(seen), len(KINDS))
        model.weights, model.bias = _fit_weights(features, np.array([r.toxic for r in seen]))
    if toxic == 0 or not stems:
        model.weights, model.bias = (2.0 * OPEN * (toxic > 0)).tolist(), -1.0
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 5000) -> DataFrame:
    """Train on labelled documents outside the held-out fifth and score every row.

    Returns doc_id, held_out (crc32 of the id's text is divisible by 5), score
    (0 to 1) and predicted (1 from 0.5 on).  Null and empty texts match nothing
    and get the score of a clean text.  Without toxic labels nothing is toxic.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_toxicity(documents, labels.filter(~held_out), sample)
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
