"""Unpadded packing: every id is placed once, sequences are full, and few rests are cut.

All texts are made up.
"""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from platewise.llm import byte_tokens, slack_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts() -> list[tuple[int | None, str | None]]:
    random_ = random.Random(5)

    def word() -> str:
        return "".join(random_.choices("aeioustrnlé", k=random_.randint(1, 8)))

    rows = [(i, " ".join(word() for _ in range(random_.randint(0, 150)))) for i in range(300)]
    return rows + [
        (300, None), (301, ""), (302, " \n\n  x "), (7, rows[7][1]), (7, "another text"), (None, "no id"), (None, None),
        (303, "\n".join(" ".join(word() for _ in range(60)) for _ in range(900))),
        (304, "it's 漢字 <|endoftext|>  ½  \x1c tail \t\n"),
    ]


def test_every_id_has_one_place_and_sequences_are_full(spark):
    rows = texts()
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, start string, ids string")
    placed = slack_packing.pack_windows(frame.repartition(3), TOKENIZER, 128).collect()
    encode = Tokenizer.from_file(TOKENIZER)
    want = sorted((-1 if i is None else i, *encode.encode(t or "", add_special_tokens=False).ids, 0) for i, t in rows)
    parts, sequences = {}, {}
    for r in placed:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        parts.setdefault((-1 if r.doc_id is None else r.doc_id, r.doc_tokens), []).append((r.start, *ids))
    # Documents that share an id differ in length here, but for one repeated row.
    got = []
    for (doc_id, total), pieces in parts.items():
        pieces.sort()
        copies = 2 if (doc_id == 7 and sum(len(p) - 1 for p in pieces) == 2 * total) else 1
        if copies == 1:
            assert [p[0] for p in pieces] == list(np.cumsum([0] + [len(p) - 1 for p in pieces[:-1]]))
            got.append((doc_id, *(x for p in pieces for x in p[1:])))
        else:
            whole = [w for w in want if w[0] == doc_id and len(w) == total + 1]
            assert sorted(x for p in pieces for x in p[1:]) == sorted(x for w in whole for x in w[1:])
            got += whole
    assert sorted(got) == want
    lengths = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        lengths.append(end)
    assert all(n == 128 or n & (n - 1) == 0 for n in lengths)
    assert sum(n < 128 for n in lengths) <= 3 * 7


def test_chosen_rests_leave_the_least_room():
    random_ = random.Random(1)
    for _ in range(200):
        window = slack_packing.Window(100)
        lengths = [random_.randint(1, 60) for _ in range(random_.randint(1, 9))]
        for n in lengths:
            window.add((np.zeros(n, "<u4"), 0, 0, n))
        room = random_.randint(0, 99)
        chosen = window.least_slack(room)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)
        assert sum(chosen) == best
        assert all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_equal_lengths_are_cut_to_fill_sequences(spark):
    """No choice of whole texts fills a sequence here."""
    frame = spark.createDataFrame([(i, "a" + " a" * 58) for i in range(200)], "doc_id long, text string").coalesce(1)
    placed = slack_packing.pack_windows(frame, TOKENIZER, 100).collect()
    assert sum(r.length for r in placed) == 200 * 60
    assert len({r.sequence_id for r in placed}) == 120


def test_no_documents(spark):
    assert slack_packing.pack_windows(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("size", [7, 1 << 18])
def test_long_texts_are_encoded_in_slices(monkeypatch, size):
    monkeypatch.setattr(byte_tokens, "SLICE", size)
    encoder, plain = byte_tokens.byte_encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    assert encoder.fast is not None
    for _, text in texts():
        assert encoder.encode(text).tolist() == plain.encode(text or "", add_special_tokens=False).ids
