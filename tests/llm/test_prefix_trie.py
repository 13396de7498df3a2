"""The trie of conversations against brute force.

All turns are made up.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from platewise.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, path string"


def conversations() -> list[tuple]:
    random_ = random.Random(3)
    rows = []
    for c in random_.sample(range(400), 260):
        turns = random_.randint(1, 12)
        first = c % 3
        rows += [(c, t, "user" if t % 2 else "assistant", f"turn {first if t < 2 else random_.randint(0, 1)} é" * t)
                 for t in range(turns)]
    # Copies of one conversation, under ids whose families have no first member.
    rows += [(1000 + 5 * i + 1, t, None if t else "user", None if t == 9 else "same") for i in range(60) for t in range(15)]
    rows += [(2000, t, "user", f"long {t}") for t in range(400)] + [(2001, None, "user", "no number"), (2001, 0, "user", "x")]
    rows += [(2001, 0, "user", "x"), (None, 1, "user", "of no conversation")]
    random_.shuffle(rows)
    return rows


def by_hand(rows: list[tuple]) -> set[tuple]:
    own = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        turns = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node] if node in children else 0,
         leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.mark.parametrize("turns,paths", [(1 << 19, 16), (40, 2), (150, 5)])
def test_nodes_equal_brute_force(spark, monkeypatch, turns, paths):
    """In one shard, or in many whose spines are merged in several rounds."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns)
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", paths)
    rows = conversations()
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(5)
    found = prefix_trie.prefix_trie(prefix_trie.conversation_paths(frame)).collect()
    want = by_hand(rows)
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_parentheses_find_their_partners():
    random_ = random.Random(2)
    for n in (1, 2, 5, 40, 300):
        bits, excess = [True], 1
        while excess or sum(bits) < n:
            up = sum(bits) < n and (excess == 1 or random_.random() < 0.55)
            bits.append(up)
            excess += 1 if up else -1
        stack, want = [], {}
        for i, b in enumerate(bits):
            if b:
                stack.append(i)
            else:
                want[stack.pop()] = i
        tree = prefix_trie.Parentheses(np.array(bits))
        assert dict(zip(tree.opens.tolist(), tree.find_close().tolist())) == want


def test_conversations_without_turns_and_empty_tables(spark):
    # The family's first conversation is absent, and this one has one turn, which it gives up.
    lonely = next(c for c in range(1, 99) if c % 5 and zlib.crc32(str(c).encode()) % 9)
    frame = spark.createDataFrame([(lonely, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_trie(prefix_trie.conversation_paths(frame)).collect()
    assert [tuple(r)[:7] for r in found] == [(lonely, 0, None, 1, 0, 1, 0)]
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(frame.limit(0))).count() == 0
