"""Packing into sequences: ids by the tokenizer library, whole texts back, and few sequences."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from offerlake.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _pieces(doc_id, ids, most=1024):
    first = len(ids) % most or most
    bounds = [0, *range(first, len(ids) + 1, most)]
    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
        yield doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())


def _check_places(rows):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
    return len(places)


def test_documents_are_packed_whole(spark, odd, tokenizer):
    rows = packing.documents_packing(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    ids = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in docs]
    assert Counter(tuple(r)[:5] for r in rows) == Counter(p for d, i in ids for p in _pieces(d, i))
    least = -(-sum(len(i) for _, i in ids) // 1024)
    assert least <= _check_places(rows) <= least * 1.005 + 1


def test_sequences_hold_the_ids_of_odd_texts(spark, texts, tokenizer):
    rows = [(1, None), (2, ""), (3, "a <|endoftext|> b"), (4, "Ünï code \x85\x1c x" * 40), (5, "x y" + " " * 150_000 + "z"), (5, "again"), (5, "again"), (None, "no id")]
    pieces = packing.token_pieces(texts(*rows), os.environ["TOKENIZER_DIR"])
    assert pieces.columns == ["doc_id", "source", "lang", "size", "digest", "piece", "start", "length", "ids"]
    packed = packing.pack(pieces, ["doc_id", "piece"])
    found = packed.collect()
    _check_places(found)
    whole = packing.sequences(packed).collect()
    assert all(len(r.ids) <= 4096 for r in whole)
    used = Counter(np.frombuffer(b"".join(r.ids for r in whole), "<u4").tolist())
    assert used == sum((Counter(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for _, t in rows), Counter())
    assert packing.pack(pieces.limit(0), ["doc_id"]).count() == 0


def test_plans_use_every_piece_and_few_sequences():
    draw = np.random.default_rng(5)
    for lengths in ([], [1024], [1] * 5000, [600] * 50, draw.integers(1, 1025, 20_000), draw.integers(1, 90, 3000), draw.geometric(0.003, 5000).clip(1, 1024)):
        counts = np.bincount(np.array(lengths, int), minlength=1025)
        plan = packing.plan_sequences(counts)
        used = np.zeros(1025, int)
        for repeats, pattern in plan:
            assert repeats > 0 and sum(n * times for n, times in pattern.items()) <= 1024
            for n, times in pattern.items():
                used[n] += repeats * times
        assert (used == counts).all()
        least = max(-(-int(sum(lengths)) // 1024), int((np.array(lengths) > 512).sum()))
        assert sum(repeats for repeats, _ in plan) <= least * 1.01 + 1


def test_fit_finds_exact_repeats():
    counts = np.zeros(1025, int)
    counts[[100, 924, 300, 424]] = 70, 70, 200, 100
    plan = packing.plan_sequences(counts)
    assert sorted((r, sorted(p.items())) for r, p in plan) == [(70, [(100, 1), (924, 1)]), (100, [(300, 2), (424, 1)])]
