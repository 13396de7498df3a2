"""The composed machine against patterns that look at one match at a time."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from platewise.llm.clause_grammar import COUNTS, FRAMES, KINDS, Transducer, grammar

PATTERNS = [r"r.*\|", r"n[ot]{0,2}\|", r"t[^ih]{0,4}\||\|[^ih]{0,3}t", r"\|"]


def test_matches_are_named_like_single_patterns_do():
    random_ = random.Random(6)
    for _ in range(5000):
        clause = "".join(random_.choices("ihtnro", [3, 2, 2, 2, 1, 8], k=random_.randint(0, 14)))
        want = Counter()
        for at, symbol in enumerate(clause):
            if symbol in "ih":
                around = f"{clause[:at]}|{clause[at + 1:]}"
                want[symbol, next(f for f, p in zip(FRAMES, PATTERNS) if re.search(p, around))] += 1
        assert np.array_equal(COUNTS.weigh(clause) + np.zeros(len(KINDS)), [want[k] for k in KINDS]), clause


def test_composition_adds_weights_of_both():
    double = Transducer(0, "ab", lambda state, symbol: (1 - state, (symbol,) * 2, 1), lambda state: (("a",), 100))
    count = Transducer(0, "ab", lambda state, symbol: (0, (), 10 if symbol == "a" else 0))
    assert double.then(count).weigh("aba") == 3 + 40 + 100 + 10


def test_weights_score_clauses():
    weights = np.where([frame == "aimed" for _, frame in KINDS], 2.0, 0.5)
    assert grammar(weights).weigh("toio" + "ooooo" + "h") == 2.5
