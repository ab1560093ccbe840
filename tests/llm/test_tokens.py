"""Token ids and counts against the tokenizers' own libraries."""

import os
import random

import sentencepiece
import tiktoken

from offerlake.llm import byte_bpe, token_counts
from offerlake.session import scratch_dir

PARTS = ["a", "the", "in", "'s", "'LL", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "日本", "1", "٣", "!", "…", "😀", "ing", "tion", "aaaaaaaa", "xyxyxy", "\x00", "<|endoftext|>"]


def _texts(n):
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(n)] + ["a" * 3000, " " * 500, "ab" * 1000]


def _merges():
    return byte_bpe.Merges(byte_bpe.read_ranks(byte_bpe.default_ranks()))


def test_ids_equal_those_of_tiktoken():
    merges = _merges()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=merges.ranks, special_tokens={})
    encoder = byte_bpe.Encoder(merges, remembered=500)
    for texts in (_texts(2000), [], [""], _texts(3)):
        ids, at = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [own.encode_ordinary(t) for t in texts]


def test_merges_that_make_a_lower_pair():
    """In this made-up vocabulary, merging "bc" first makes the earlier pair "abc"."""
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abc": 256, b"bc": 299, b"cb": 301}
    merges = byte_bpe.Merges(ranks)
    words = [b"abcbc", b"bcbcab", b"aabcb", b"cbcbcb"]
    ids, counts = merges.replay(words)
    ends = counts.cumsum()
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == [merges.alone(w) for w in words]


def test_round_trip(texts):
    rows = [*enumerate(_texts(200)), (900, None), (900, None)]
    merges = _merges()
    encoded = byte_bpe.encode(texts(*rows), merges)
    decoded = byte_bpe.decode(encoded, merges).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in decoded) == sorted((i, (t or "").encode()) for i, t in rows)
    assert byte_bpe.decode(byte_bpe.encode(texts(), merges), merges).count() == 0


def test_counts_are_cached(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    cache = scratch_dir(spark, "test-cache")
    rows = [(1, "Some text."), (2, "some text."), (3, None), (4, ""), (5, "Some text."), (6, "long " * 50_000)]
    expected = sorted((i, len(own.encode(t or ""))) for i, t in rows)
    for _ in range(2):
        assert sorted((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(texts(*rows), model, cache).collect()) == expected
        assert spark.read.parquet(cache).count() == 4
    assert token_counts.count_tokens(texts((7, "new"), (8, "Some text.")), model, cache).count() == 2
    assert spark.read.parquet(cache).count() == 5
