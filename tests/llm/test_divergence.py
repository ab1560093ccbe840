"""Divergence of sources, against the same arithmetic written out in Python."""

import re
from collections import Counter, defaultdict

import pytest

from offerlake.llm import divergence


def _distance(p, q):
    return (p - q) ** 2 // (p + q)


def _expected(rows):
    used, in_docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        used[lang or ""][source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    for lang, sources in used.items():
        kept = [t for t, n in in_docs[lang].items() if n >= 10]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        of, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in of.items():
            pairs = [(-sum(_distance(p[t], of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-_distance(p[t], q[t]), t.encode()) for t in kept if sources[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


def _check(docs):
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert sorted(found) == sorted(_expected(docs.select("text", "lang", "source").collect()))
    return found


@pytest.mark.parametrize("shard_rows", (40, 250_000))
def test_equals_brute_force(spark, odd, monkeypatch, shard_rows):
    monkeypatch.setattr(divergence, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(divergence, "COMPARED_CELLS", 30)
    texts = ["Ähre Wort-wort WORT", "straße\x00STRASSE \x7f über", "", None, "one two three", "one 2 one", "zwei\nwort zwei", "ß" * 300]
    rows = [(i, texts[i * 7 % 8], ("de", "", None, "en")[i // 30 % 4], ("a", "b", None, "c é")[i % 4], "x") for i in range(240)]
    _check(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, term string"))
    if shard_rows > 40:
        _check(spark.read.parquet(f"{odd}/documents.parquet"))


def test_sources_without_words_are_equal(spark):
    rows = [("only once", "en", "a"), (None, "en", "b"), ("", "fr", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(_check(docs)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert _check(docs.limit(0)) == []
