"""Texts of several blocks, made up of random words."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from platewise.llm import repeated_text, textops


def test_repeats_within_and_across_long_texts(spark):
    random_ = random.Random(6)
    words = " ".join(str(random_.getrandbits(40)) for _ in range(70_000)).encode()
    passage = b"".join(str(random_.getrandbits(40)).encode() for _ in range(30))
    edge = textops.BLOCK
    long = words[:edge - 150] + passage + words[edge - 150:2 * edge] + passage + words[2 * edge:3 * edge]
    rows = [(1, long.decode()), (2, "short " + passage.decode()), (3, (words[3 * edge:] + long[edge - 500:edge + 400]).decode())]
    seen, want = set(), {}
    for doc_id, text in rows:
        body = text.encode()
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - 99):
            key = hashlib.blake2b(body[p:p + 100], digest_size=8).digest()
            if key in seen:
                gone[p:p + 100] = True
            seen.add(key)
        want[doc_id] = bytes(np.frombuffer(body, np.uint8)[~gone])
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.document.doc_id: bytes(r.kept) for r in found.collect()} == want
