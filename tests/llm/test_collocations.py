"""Phrases against brute force on small texts, all made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from platewise.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, rank string"


def texts() -> list[tuple[str | None, str | None]]:
    random_ = random.Random(8)
    phrases = ["New York city hall", "big Été sale", "ha ha ha ha ha", "of the", "as well as", "x\ty  z"]
    rows: list[tuple[str | None, str | None]] = []
    for lang in ("en", "de", None):
        for _ in range(150):
            parts = random_.choices(phrases + ["the", "of", "rare" + str(random_.randint(0, 99)), "city", ". ", "\n", ","], k=40)
            rows.append((" ".join(parts), lang))
    rows += [(None, "en"), ("", "fr"), (" . ", "fr"), ("once only", "es"), (rows[0][0], "en"), ("of the " * 60_000, "en"),
             ("x" * 600_000 + " of the", "en")]
    return rows


def by_hand(rows, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        hidden = {p[i:j] for p, longer in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * longer >= 80 * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, left, right = min(
                    (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard,block,top", [(1 << 19, 1 << 18, 2000), (700, 100, 5)])
def test_phrases_equal_brute_force(spark, monkeypatch, shard, block, top):
    monkeypatch.setattr(collocations, "SHARD", shard)
    monkeypatch.setattr(collocations, "BLOCK", block)
    frame = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(texts())], DOCS).repartition(3)
    found = sorted(tuple(r) for r in collocations.collocations(frame, least=30, top=top).collect())
    assert found == by_hand(texts(), 30, top)


def test_no_documents_and_no_phrases(spark):
    frame = spark.createDataFrame([(1, "a few words", None, "x", "y"), (2, None, "en", "x", "y")], DOCS)
    assert collocations.collocations(frame).count() == 0
    assert collocations.collocations(frame.limit(0)).count() == 0
