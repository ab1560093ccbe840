"""Exact and near copies against brute force."""

import hashlib
import random
import string
from collections import defaultdict

import corpus_pipeline
from offerlake.llm import exact_copies, near_copies
from offerlake.llm.components import components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_copies_keep_the_largest_key(spark, texts):
    rows = [(1, "Same TEXT"), (2, "same text"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 300_000), (7, "x" * 300_000)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_copies.mark_copies(texts(*rows)).collect())) == expected
    kept = exact_copies.drop_copies(texts(*rows))
    assert kept.columns == texts(*rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7]


def test_exact_copies_without_keys_or_rows(texts):
    assert exact_copies.drop_copies(texts((None, "a"), (None, "A"), (None, "b"))).count() == 2
    assert exact_copies.mark_copies(texts()).count() == 0


def _brute_force(rows, similarity=85):
    sets = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("red blue green old new".split())
    return " ".join(words)


def test_near_copies_match_brute_force(texts, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(400)]
    rows = []
    for length, copies in ((150, 60), (40, 20), (12, 10), (7, 6)):
        base = rng.choices(vocabulary, k=length)
        rows += [_edited(rng, base, rng.randrange(1 + length // 20)) for _ in range(copies)]
    rows += [None, "", " \n", "one", "One", "two words", rows[0].upper()]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 10))
    expected = _brute_force(rows)
    for block in (1_000, 15):  # one task per family, then several
        monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
        monkeypatch.setattr(near_copies, "BLOCK_SKETCHES", 2 * block)
        found = near_copies.near_copies(texts(*rows)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_copies.drop_near_copies(texts(*rows))
    assert {r.doc_id for r in kept.collect()} == {c for _, c in expected.values()}


def test_similarity_of_near_copies_can_be_chosen(spark, texts):
    rng = random.Random(6)
    rows = []
    for k in range(60):  # pairs that share 81 to 84 of 100 sequences, and some fewer
        words = [f"w{k}x{i}" for i in range(rng.randrange(100, 300))]
        cut = round(len(words) * rng.uniform(0.77, 0.845))
        rows += [" ".join(words), " ".join(words[:cut])]
    rows = list(enumerate(rows))
    expected = _brute_force(rows, 80)
    assert 60 < len({c for _, c in expected.values()}) < 120 == len({c for _, c in _brute_force(rows).values()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(texts(*rows), similarity=80).collect()} == expected
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, texts(*rows), "").collect()} == {c for _, c in expected.values()}


def test_near_copies_of_odd_tables(texts):
    assert near_copies.near_copies(texts()).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")]
    assert {(r.doc_id, r.component_id) for r in near_copies.near_copies(texts(*rows)).collect()} == {(None, 3), (3, 3)}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}
