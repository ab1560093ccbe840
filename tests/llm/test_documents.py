"""What the jobs return for a whole table of documents, column by column.

Each job runs over tables with nulls and repeated texts and is compared with
the same rules written out in Python.
"""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken

from offerlake.llm import byte_bpe, mixing, personal_data, quality, shards, token_counts, toxicity

from .test_tables import _targets
from .test_texts import _base_spans, _measures


@pytest.fixture(scope="module")
def documents(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").collect()}


def test_personal_data_of_documents(spark, odd, documents):
    found = personal_data.documents_personal_data(spark, odd).collect()
    assert len(found) == len(documents)
    for r in found:
        spans = _base_spans(documents[r.doc_id].text)
        kinds = Counter(kind for _, _, kind in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        base = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_token_counts_of_documents(spark, odd, documents):
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {i: r.text or "" for i, r in documents.items()}
    expected = {i: (len(t.encode()), n := len(own.encode(t)), n > 4096) for i, t in texts.items()}
    for _ in range(2):  # the second time from the cache
        found = token_counts.documents_token_counts(spark, odd).collect()
        assert len(found) == len(expected) and {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == expected
    assert any(over for _, _, over in expected.values())


def test_toxicity_of_documents(spark, odd, documents):
    found = toxicity.documents_toxicity(spark, odd).collect()
    assert {r.doc_id for r in found} == set(documents) and len(found) == len(documents)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    by_text = defaultdict(set)
    for r in found:
        by_text[documents[r.doc_id].text].add(r.score)
    assert all(len(scores) == 1 for scores in by_text.values())


def test_mix_of_documents(spark, odd, documents):
    found = mixing.documents_mix(spark, odd).collect()
    size = {i: _measures(r.text)[0] for i, r in documents.items()}
    of_source = Counter()
    for i, r in documents.items():
        of_source[r.source] += size[i]
    targets, taken, largest = _targets(of_source), Counter(), Counter()
    for r in found:
        source = documents[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], of_source[source]) and abs(r.target - targets[source]) < 1e-6
        assert r.taken in [k * r.size for k in range(4)]
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    assert len(found) == len(documents) and all(abs(taken[s] - targets[s]) <= largest[s] for s in of_source)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.documents_mix(spark, odd).collect()))


def test_shards_of_documents(spark, odd, documents):
    found = shards.documents_shards(spark, odd).collect()
    slots = defaultdict(list)
    for r in found:
        text = (documents[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_of_documents(spark, odd, documents):
    kept = {r.doc_id for r in quality.keep_good(spark.read.parquet(f"{odd}/documents.parquet")).collect()}
    for r in quality.documents_quality(spark, odd).collect():
        measures = _measures(documents[r.doc_id].text)
        assert tuple(r)[1:6] == measures
        assert r.base_failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert r.kept == (r.doc_id in kept) and not (r.kept and r.base_failed)
    assert 0 < len(kept) < len(documents)


def test_token_ids_of_documents(spark, odd, documents):
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks()), special_tokens={})
    found = byte_bpe.documents_token_ids(spark, odd).collect()
    assert len(found) == len(documents)
    for r in found:
        text = documents[r.doc_id].text or ""
        ids = own.encode_ordinary(text)
        joined = " ".join(map(str, ids))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
