"""Mixing, sharding and the whole pipeline."""

import itertools
from collections import Counter, defaultdict

import corpus_pipeline
from pyspark.sql import functions as F

from offerlake.llm import mixing, shards
from offerlake.session import checkpoint_root
from offerlake.sources.storage import list_names


def _targets(sizes):
    """Reshare what goes beyond a limit until nothing does."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), itertools.cycle(mixing.WEIGHTS)))
    found, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        unit = left / sum(weights[s] for s in free)
        above = {s for s in free if weights[s] * unit > 3 * sizes[s]}
        if not above:
            return found | {s: weights[s] * unit for s in free}
        found |= {s: 3 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        free -= above
    return found


def test_targets_stop_at_the_limit(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500, None: 3}, {"a": 7}, {"a": 1, "b": 1, "c": 1000}, {"a": 0, "b": 5}):
        found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        expected = _targets(sizes)
        assert all(abs(r.target - expected[r.source]) < 1e-6 for r in found.collect())


def test_mix_comes_near_its_targets(spark):
    rows = [(i, None if i % 10 == 0 else f"s{i % 3}", i * 7 % 90) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, source string, size long")
    taken = mixing.with_copies(docs).collect()
    assert len(taken) == 3000 and max(r.copies for r in taken) <= 3
    words = defaultdict(int)
    for r in taken:
        words[r.source] += r.size * r.copies
    assert all(abs(words[r.source] - r.target) <= 90 for r in taken)
    again = mixing.with_copies(docs.repartition(7)).collect()
    assert {(r.id, r.copies) for r in taken} == {(r.id, r.copies) for r in again}


def test_mixed_returns_whole_rows(texts):
    docs = texts((1, "a b c"), (1, "a b c"), (2, None), (None, "d"))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(texts()).count() == 0


def test_hilbert_curve_visits_neighbours(spark):
    for dimensions, bits in ((2, 3), (3, 2), (4, 1)):
        cells = [(list(c),) for c in itertools.product(range(1 << bits), repeat=dimensions)]
        placed = spark.createDataFrame(cells, "c array<int>").select("c", shards.hilbert_index(F.col("c"), dimensions, bits).alias("h")).orderBy("h").collect()
        assert [r.h for r in placed] == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a.c, b.c)) == 1 for a, b in zip(placed, placed[1:]))


def test_levels_tell_texts_with_equal_beginnings_apart(spark):
    names = [f"common_crawl_{i:04d}" for i in range(1600)]
    rows = [(n,) for n in names] + [("common_crawl_0000",)] * 1600 + [(None,)]
    df = spark.createDataFrame(rows, "source string")
    found = {r.source: r.level for r in df.select("source", shards.levels(df, ("source",))[0].alias("level")).distinct().collect()}
    assert found[None] == found[names[0]] == 0 and found[names[-1]] == 15
    assert [found[n] for n in names] == sorted(found[n] for n in names) and len(set(found.values())) >= 8


def test_shards_are_equal_and_gapless(texts):
    for n in (0, 5, 100):
        rows = shards.sharded(texts(*[(None if i % 9 == 0 else i, "x") for i in range(n)]), 16, ("source", "doc_id"), ("doc_id",)).collect()
        sizes = Counter(r.shard for r in rows)
        assert len(rows) == n and max(sizes.values(), default=0) - min((sizes[s] for s in range(16)), default=0) <= 1
        assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(k)) for s, k in sizes.items())


def test_pipeline_leaves_only_its_result(spark, sf_small):
    runs = f"{checkpoint_root(spark)}/offerlake-runs"
    before = set(list_names(spark, runs))
    docs = corpus_pipeline.run(spark, sf_small)
    (left,) = set(list_names(spark, runs)) - before
    assert left.startswith("token-ids-") and docs.count() > 0


def test_pipeline_stages_accept_odd_tables(spark, texts, sf_small, odd):
    for base in (sf_small, odd):
        assert corpus_pipeline.run(spark, base).where("size(ids) > 0").count() > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, texts().drop("ids"), sf_small).count() == 0, name
