"""Corpus operators against brute force on small rows that the tests build.

All texts are made up; they include nulls, empty and long texts, repeated
rows, repeated and missing ids, and extra columns named like results.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.llm import (
    markov_model, mixing, near_vectors, packing, repeated_text, shingle_join, token_store, tokens, toxicity,
    url_trust, vector_search,
)

DOCS = "doc_id long, text string, source string, size string, n_shingles string, score string"


def words(seed: int, n: int) -> str:
    random_ = random.Random(seed)
    return " ".join("".join(random_.choices("aeioustrnlé", k=random_.randint(2, 7))) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    base, passage = words(1, 120), words(2, 60)
    edited = base.split()
    edited[50] = "changed"
    return [
        (1, base), (2, " ".join(edited)), (3, base.upper()), (4, None), (5, ""), (6, " \t\n"), (7, "two words"),
        (8, "Two  words"), (9, words(3, 80) + " " + passage), (10, passage + " " + words(4, 80)), (11, "ab " * 200),
        (12, words(5, 4000)), (13, base), (14, words(5, 4000)[:9000]), (None, passage),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "abc"[k % 3] if k % 5 else None, "x", "y", "z") for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_by_hand(rows: list[tuple[int | None, str | None]]) -> dict:
    seen, want = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - 99):
            if body[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(body[p:p + 100])
        want[doc_id] = (int(gone.sum()), bytes(np.frombuffer(body, np.uint8)[~gone]))
    return want


def test_repeats_are_cut_like_brute_force(documents):
    rows = repeated_text.remove_repeats(documents).select("document.doc_id", "n_removed", "kept").collect()
    want = cut_by_hand(texts())
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == want
    assert len(rows) == len(want)


def test_repeats_under_a_very_common_passage(spark):
    """One passage in every document, in new surroundings or in a few repeated ones."""
    passage, line = words(50, 12), words(51, 25) + "\n"
    rows = [(i, f"{words(100 + i % 40, 30)} {passage} {words(200 + i % 60, 30)}" + line * (i % 4)) for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    typed = frame.select(F.col("doc_id").alias("doc"), F.lit(0).alias("tag"), "text")
    segments = Counter(r.gram for r in repeated_text.text_segments(typed).collect())
    common = {r.gram for r in repeated_text.common_grams(typed, 1 / 50).collect()}
    total = sum(segments.values())
    assert {g for g, n in segments.items() if n >= total / 50} <= common and len(common) <= 100
    found = repeated_text.remove_repeats(frame).select("document.doc_id", "n_removed", "kept").collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == cut_by_hand(rows)


def test_row_listed_twice_keeps_its_text(spark):
    rows = spark.createDataFrame([(1, words(8, 100))] * 2, "doc_id long, text string")
    assert [r.n_removed for r in repeated_text.remove_repeats(rows).collect()] == [0, 0]


def shingle_groups(rows) -> dict:
    """(set size, smallest id reachable) of every document, by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    links = [(a, b) for a in sets for b in sets if None not in (a, b) and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in sets.items()}


def edited_copies(n: int) -> list[tuple[int, str]]:
    """Copies of one text with up to eight other words and a shorter end: many pairs lie close to 75%."""
    random_ = random.Random(9)
    rows = []
    for doc_id in range(n):
        copy = words(6, 130).split()[:random_.randint(110, 130)]
        for place in random_.sample(range(len(copy)), random_.randint(1, 8)):
            copy[place] = f"other{random_.randint(0, 50)}"
        rows.append((doc_id, " ".join(copy)))
    return rows


def test_shingle_components_match_all_pairs(spark, documents):
    copies = [(100 + i, text) for i, text in edited_copies(150)]
    both = documents.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    rows = shingle_join.shingle_components(both).collect()
    want = shingle_groups(texts() + copies)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert 1 < len({want[i][1] for i, _ in copies}) < len(copies)


def test_texts_that_share_an_id_are_compared_each(spark):
    one, other = words(60, 90), words(61, 90)
    rows = [(1, one), (2, one), (2, other), (3, other + " end"), (4, words(62, 90)), (5, other), (5, words(62, 90) + " end"),
            (6, words(63, 90)), (7, words(64, 90)), (7, words(64, 90)), (None, one)]
    found = shingle_join.shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {
        (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 6), (7, 7), (None, None)}


def test_one_row_of_each_group_stays(spark):
    one, other, third = words(60, 90), words(61, 90), words(62, 90)
    rows = [(1, one), (1, one), (2, one + " end"), (3, other), (4, third), (4, other + " end"), (None, words(63, 90))]
    rows += [rows[-1], (5, None), (6, None)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([rows[0], rows[3], rows[4], rows[6], rows[8], rows[9]])


def test_mix_meets_targets(documents):
    mixed = mixing.mix_sources(documents.withColumn("sources", F.array("source"))).collect()
    taken = defaultdict(int)
    for r in mixed:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.targets[0]] += r.taken
    assert all(abs(got - want) <= 1 for want, got in taken.items())


def test_flow_uses_overlapping_sources_once_before_repeating():
    flow = mixing.min_cost_flow({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 15}, (0.0, 1.0))
    assert flow == {("a",): 10, ("a", "b"): 10, ("b",): 10}


def test_targets_stop_at_twice_a_source():
    assert mixing.source_targets({"a": 10, "b": 100, None: 0}, (5, 2, 1), 1.5, 2) == {"a": 20.0, "b": 145.0, None: 0.0}


def expected_ids() -> dict:
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer())
    return {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts()}


def test_every_latin_letter_is_encoded_like_the_tokenizer_does():
    encoder = tokens.TextEncoder(tokenizer())
    assert encoder.direct
    for letter in map(chr, range(1, 0x250)):
        for text in (letter, f"a{letter}b", f"{letter}li x"):
            ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids, text


def test_packing_is_gapless_and_complete(documents):
    want, sequences, pieces = expected_ids(), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, tokenizer()).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    for doc_id, ids in want.items():
        found = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.length for r in found] == [len(ids[k:k + 4096]) for k in range(0, len(ids), 4096)]
        assert found[0].ids_crc32 == zlib.crc32(np.array(ids[:4096], "<u4").tobytes())


def test_plan_needs_few_sequences():
    random_ = random.Random(4)
    for capacity in (10, 4096):
        histogram = Counter(min(capacity, 1 + int(random_.expovariate(4 / capacity))) for _ in range(5000))
        _, n = packing.plan_sequences(dict(histogram), capacity)
        assert n <= 1.01 * sum(k * v for k, v in histogram.items()) / capacity + 1


def test_token_store_round_trip(documents):
    start, want = 0, {}
    for doc_id, ids in sorted(expected_ids().items(), key=lambda r: (r[0] is not None, r[0] or 0)):
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = token_store.token_files(documents, tokenizer()).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == want


def test_perfect_hash_is_minimal():
    keys = token_store.document_keys(np.arange(5000), np.zeros(5000, bool), np.zeros(5000, np.int64))
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_language_model_beats_single_words(spark):
    # Two made-up languages: a text's words tell which one comes next.
    rows = [(i, " ".join(random.Random(i).choices(["ba", "be", "bi"] if i % 2 else ["ko", "ku", "ka"], k=40)), i % 7 == 2)
            for i in range(200)] + [(900, None, False), (901, "", True), (902, "unseen words", True)]
    scored = markov_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), states=4)
    rows = {r.doc_id: r for r in scored.collect()}
    held_out = [r for r in rows.values() if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    assert (rows[900].n_tokens, rows[902].n_known) == (1, 1)


def test_parts_of_a_text_add_up_to_the_counts_of_the_whole():
    random_ = np.random.default_rng(4)
    prior = np.full(markov_model.CLASSES, 1e-9)
    prior[:6] = 1 / 6
    model = markov_model.MarkovModel.random(3, prior / prior.sum(), 5)
    model.move = np.array([[0.8, 0.1, 0.1], [0.2, 0.7, 0.1], [0.1, 0.3, 0.6]])
    model.start = np.array([0.7, 0.2, 0.1])
    texts_ = [random_.integers(0, 6, n).astype("<u2") for n in (1, 64, 65, 500)]
    starts, moves, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 6))
    for text in texts_:
        forward, back = [model.start * model.emit[:, text[0]]], [np.ones(3)]
        for c in text[1:]:
            forward.append(forward[-1] @ model.move * model.emit[:, c])
            forward[-1] /= forward[-1].sum()
        for c in text[:0:-1]:
            back.append(model.move @ (model.emit[:, c] * back[-1]))
            back[-1] /= back[-1].sum()
        shares = np.array(forward) * back[::-1]
        shares /= shares.sum(axis=1, keepdims=True)
        starts += shares[0]
        np.add.at(emissions.T, text, shares)
        for t in range(1, len(text)):
            pair = forward[t - 1][:, None] * model.move * model.emit[:, text[t]] * back[::-1][t]
            moves += pair / pair.sum()
    found = model.expected(markov_model._spans([t.tobytes() for t in texts_]))
    assert np.allclose(found[0], starts, atol=1e-3)
    assert np.allclose(found[1], moves, atol=0.05) and np.isclose(found[1].sum(), 626, atol=0.01)
    assert np.allclose(found[2][:, :6], emissions, atol=0.05)


def vectors(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(60, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.vstack([base, base + 0.02 * random_.normal(size=base.shape), base[:9]]))]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None), (204, [None] * 16, 1)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_near_vectors_match_all_pairs(spark):
    rows, table = vectors(spark)
    x = np.array([v for _, v, _ in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 205))


def test_repeated_rows_count_as_one_vector(spark):
    _, table = vectors(spark)
    twice = table.union(table)
    once = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert all(r == once[r.vec_id] for r in near_vectors.near_vectors(twice).collect())
    assert sorted(vector_search.top_matches(twice, every=10).collect()) == sorted(
        vector_search.top_matches(table, every=10).collect())


def test_very_long_vectors_are_compared(spark):
    x = np.random.default_rng(4).normal(size=(2, 5000))
    rows = [(1, x[0].tolist(), 0), (2, (x[0] + 0.01 * x[1]).tolist(), 0), (3, x[1].tolist(), 0), (4, x[1].tolist()[:9], 0)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4)}


def test_search_is_exact(spark):
    rows, table = vectors(spark)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows}
    whole[203] = whole[0]
    whole[201] = np.zeros(16, int)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_matches(table, every=10).collect()}
    want = {}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert found == want


@pytest.mark.parametrize("low, high", [(-9, 9), (1, 9), (-9, 0)])
def test_search_is_exact_beyond_the_first_rows(low, high):
    random_ = np.random.default_rng(3)
    rows = random_.integers(low, high, (5000, 8)).astype(float)
    ids = random_.permutation(5000)
    shard = vector_search.Shard(rows, ids)
    for query in (np.zeros(8), -np.ones(8), np.ones(8), np.eye(8)[0], random_.integers(-9, 9, 8).astype(float)):
        scores, found = shard.best(query, 7, 5)
        want = sorted((-s, i) for s, i in zip(rows @ query, ids) if i != 7)[:5]
        assert [(-s, i) for s, i in zip(scores, found)] == want


def insulting_rows() -> list[tuple[int, str, int]]:
    """Invented texts with labels; "zorgel" stands for an insult."""
    rows = []
    for i in range(400):
        text = words(i, 60).split()
        if i % 4 == 0:
            text.insert(i % 50, "zorgelin" if i % 8 else "zorgelo")
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_toxicity_finds_unseen_texts(spark):
    rows = insulting_rows()
    documents = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, labels).collect()}
    assert all(scored[i] == toxic for i, _, toxic in rows) and scored[900] == scored[901] == 0


@pytest.fixture(scope="module")
def toxicity_of(spark):
    """Scores of single texts by a model trained on the invented texts."""
    rows = spark.createDataFrame(insulting_rows(), "doc_id long, text string, toxic int")
    scores = toxicity.train_toxicity(rows.drop("toxic"), rows.drop("text"))._scores()
    return lambda text: scores(pa.array([text]))[0]


def test_quoted_and_negated_insults_score_lower(toxicity_of):
    # Made-up sentences.
    bare = toxicity_of("You are a zorgelin.")
    assert bare >= 0.5 > toxicity_of("The paper wrote that they are a zorgelin and a zorgelo.")
    assert toxicity_of("You are not a zorgelin.") < bare
    assert toxicity_of("The paper wrote that they are a zorgelin. You are a zorgelin.") >= 0.5


def test_clean_texts_that_negate_insults_teach_their_weight():
    alone, negated = (toxicity.KINDS.index(("i", frame)) for frame in ("alone", "negated"))
    features, toxic = np.zeros((400, len(toxicity.KINDS))), np.zeros(400)
    features[:100, alone], toxic[:100] = np.log(2), 1
    features[100:110, negated] = np.log(2)
    weights, bias = toxicity._fit_weights(features, toxic)
    assert weights[negated] * np.log(2) + bias < 0 < weights[alone] * np.log(2) + bias


def test_threats_count_without_insults(toxicity_of):
    # Made-up sentences.
    assert toxicity_of("I will kill you.") >= 0.5
    for text in ("They said the storm may kill them.", "I will not hurt you.", "Kill the old process first."):
        assert toxicity_of(text) < 0.5


def test_url_rules_and_links(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/")]
    pages = spark.createDataFrame([
        (1, "http://A.com/y?q", '<a href="http://friend.org/">'), (2, "https://www.bad.com/x/1#t", ""),
        (3, "http://friend.org", None), (4, "http://foe.org/p", '<a href="//www.bad.com/x/">'), (5, None, None),
        (6, "no scheme", ""),
    ], "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).collect()}
    assert rows == {
        1: ("a.com", "/y", "com/", "allow"), 2: ("www.bad.com", "/x/1", "bad.com/x/", "block"),
        3: ("friend.org", "", None, "allow"), 4: ("foe.org", "/p", None, "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_trust_settles_like_solved_equations(spark):
    """Walks over a chain of 30 hosts with some shortcuts, against the linear system they obey."""
    random_, n, damping = np.random.default_rng(6), 30, 0.85
    links = {(i, i + 1): 1 for i in range(n - 1)} | {(int(a), int(b)): 3 for a, b in random_.integers(0, n, (20, 2)) if a != b}
    move = np.zeros((n, n))
    for (a, b), weight in links.items():
        move[a, b] = weight
    move /= np.maximum(move.sum(axis=1, keepdims=True), 1)
    share = np.zeros(n)
    share[[0, 7]] = 0.75, 0.25
    want = (1 - damping) * np.linalg.solve(np.eye(n) - damping * move.T, share)
    found = url_trust.personalised_pagerank(
        spark.createDataFrame([(str(a), str(b), w) for (a, b), w in links.items()], "src string, dst string, weight long"),
        spark.createDataFrame([("0", 0.75), ("7", 0.25)], "host string, share double"), damping, 1e-4)
    scores = np.zeros(n)
    for r in found.collect():
        scores[int(r.host)] = r.score
    assert 0 <= (want - scores).min() + 1e-12 and (want - scores).sum() < 1e-4


def test_parent_domains_pass_trust_on_demand(spark):
    pages = spark.createDataFrame([(1, "http://bad.org/x/", None), (2, "http://a.bad.org/", None)],
                                  "page_id long, url string, html string")
    for parent_links, verdict in ((False, "allow"), (True, "block")):
        judged = url_trust.judge_urls(pages, [("block", "bad.org/x/")], parent_links=parent_links)
        assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: verdict}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    embeddings = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (
        repeated_text.remove_repeats(none), shingle_join.shingle_components(none), packing.pack_documents(none, tokenizer()),
        mixing.mix_sources(none.withColumn("sources", F.array("source"))), token_store.token_files(none, tokenizer()),
        markov_model.score_texts(none.withColumn("held_out", F.lit(False))), toxicity.score_toxicity(none, labels),
        near_vectors.near_vectors(embeddings), vector_search.top_matches(embeddings), url_trust.judge_urls(pages, [("allow", "com/")]),
    ):
        assert result.count() == 0
