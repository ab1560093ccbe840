"""Find texts that share most of their five-word sequences (shingles).

1. Every text gets a HyperMinHash sketch.  Its shingles' hashes are dealt into
   buckets, and each bucket keeps of its least hash only the number of leading
   zeros and a few mantissa bits.  Empty buckets borrow from a full one.
2. Runs of these registers make bands.  Texts with an equal band are
   candidates; exact copies count once.
3. The candidates' stored sketches are compared, without their texts.  The
   estimate of the similarity is corrected for registers that are equal by
   chance.  Texts near the threshold or above make families.
4. Only the texts in families are read again and compared by their full sets.
   A large family is cut into blocks: first texts meet within their block,
   then one text of each group found meets those of the other blocks.  What is
   still apart is compared only where the sketches allow a link.
5. The confirmed links make the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.components import components
from offerlake.llm.slices import map_texts
from offerlake.llm.text import stored
from offerlake.sources.feeds import read_table

#: Texts are linked when 100 * shared shingles >= similarity * all shingles of both.
SIMILARITY = 85
SHINGLE_WORDS = 5

#: Two texts at the threshold share no band with this probability at most.
MOST_MISSED = 1e-6
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

#: Texts and shingles, or sketches alone, compared in one task are at most about twice these.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 4_000_000
BLOCK_SKETCHES = 5_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: For each empty bucket, the order in which it looks for a full one.
_BORROW = np.random.default_rng(1).random((BUCKETS, BUCKETS))
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _chained(columns: list[np.ndarray]) -> np.ndarray:
    total = columns[0]
    for column in columns[1:]:
        total = total * _STEP + column
    return _mixed(total)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word sequences, A to Z in lower
    case.  A shorter text is one sequence; a text without words has none."""
    words = text.encode().lower().split()  # for bytes, both treat ASCII only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return hashes
    n = len(words) - length + 1
    return np.unique(_chained([hashes[k : k + n] for k in range(length)]))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted set of hashes."""
    first = np.searchsorted(hashes, _STARTS)
    full = np.append(first[1:], len(hashes)) > first
    least = np.zeros(BUCKETS, np.uint64)
    least[full] = hashes[first[full]]
    if not full.all():
        filled = np.flatnonzero(full)
        least[~full] = least[filled[_BORROW[np.ix_(~full, full)].argmin(1)]]
    rest = (least << np.uint64(BUCKET_BITS)) | np.uint64(1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return ((64 - exponent).clip(0, 63).astype(np.uint16) << MANTISSA_BITS) | mantissa


def band_registers(similarity: int) -> int:
    """Registers of a band: as many as find texts of that similarity, in percent, surely enough."""
    fitting = [n for n in range(1, BUCKETS + 1) if (1 - (similarity / 100) ** n) ** (BUCKETS // n) <= MOST_MISSED]
    return max(fitting, default=1)


def estimated_similarity(registers: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """Similarity of each row to ``one``, less the share of registers that are
    expected to be equal by chance."""
    ratio = sizes / size
    by_chance = 0.1699 * 2.0 ** (BUCKET_BITS - MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return ((registers == one).sum(1) - by_chance) / BUCKETS


def look_alikes(registers: np.ndarray, sizes: np.ndarray, group: np.ndarray, apart: list[np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the later rows that it may be linked with, by their sketches.

    Rows of one ``group`` aren't compared, nor are rows that agree in one of
    the labels ``apart``.  The caller may merge groups between two results.
    """
    # Five standard errors below the threshold, by the number of buckets that a set fills.
    filled = BUCKETS * -np.expm1(-sizes / BUCKETS)
    share = similarity / 100
    least = share - 5 * np.sqrt(share * (1 - share) / filled)
    for i in range(len(sizes)):
        other = group != group[i]
        other[: i + 1] = False
        for labels in apart:
            other &= labels != labels[i]
        other = np.flatnonzero(other)
        other = other[100 * np.minimum(sizes[other], sizes[i]) >= similarity * np.maximum(sizes[other], sizes[i])]
        other = other[estimated_similarity(registers[other], registers[i], sizes[other], sizes[i]) >= np.minimum(least[other], least[i])]
        if len(other):
            yield i, other


def link_sets(sets: list[np.ndarray], registers: np.ndarray, group: np.ndarray, apart: list[np.ndarray], similarity: int) -> None:
    """Merge the groups of sets that are linked.  A group is named by the number of its first set."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    mark = np.zeros(len(codes), bool)
    for i, other in look_alikes(registers, sizes, group, apart, similarity):
        mark[codes[starts[i] : ends[i]]] = True
        for j in other:
            if group[j] != group[i]:
                common = np.count_nonzero(mark[codes[starts[j] : ends[j]]])
                if 100 * common >= similarity * (sizes[i] + sizes[j] - common):
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
        mark[codes[starts[i] : ends[i]]] = False


def _sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's key, number of shingles, digest of its set and registers."""

    def prepare() -> Callable[[list[str]], pa.Array]:
        def rows(texts: list[str]) -> pa.Array:
            sets = [shingles(t) for t in texts]
            return pa.array([{"n": len(s), "content": xxhash.xxh3_128_digest(s.tobytes()), "registers": sketch(s).tobytes() if len(s) else None} for s in sets], kind_arrow)

        return rows

    kind_arrow = pa.struct([("n", pa.int64()), ("content", pa.binary()), ("registers", pa.binary())])
    kind = T.StructType([T.StructField("n", T.LongType()), T.StructField("content", T.BinaryType()), T.StructField("registers", T.BinaryType())])
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return map_texts(rows, "text", "s", kind, prepare).select("id", "s.*")


def _candidates(sets: DataFrame, similarity: int) -> DataFrame:
    """Sets that share a band with another, as ``id``, with the ``family`` of all that hang together by bands."""
    width = 2 * band_registers(similarity)  # two bytes a register
    bands = F.array(*(F.xxhash64(F.substring("registers", 1 + at, width)) for at in range(0, 2 * BUCKETS - width + 1, width)))
    banded = sets.select("id", F.posexplode(bands).alias("band", "value"))
    leaders = banded.groupBy("band", "value").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    return _families(banded.join(leaders, ["band", "value"]).where("id > leader").select(F.col("id").alias("a"), F.col("leader").alias("b")))


def _families(edges: DataFrame) -> DataFrame:
    """All nodes of the edges, as ``id``, with the least node of their component as ``family``."""
    found = components(edges)
    return found.select(F.col("node").alias("id"), F.col("component").alias("family")).union(found.select("component", "component").distinct())


def _dealt(members: DataFrame, most: int, most_shingles: int | None = None) -> DataFrame:
    """Deal each family's members evenly to as many ``parts`` as the limits ask for."""
    size = F.count(F.lit(1)) / most
    if most_shingles:
        size = F.greatest(size, F.sum("n") / most_shingles)
    return members.join(members.groupBy("family").agg(F.ceil(size).cast("int").alias("parts")), "family").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))


def _in_pairs(dealt: DataFrame) -> DataFrame:
    """A task, named by ``first`` and ``second``, for each two parts of a family."""
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return other.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Keys, registers, groups (by the number of their first row), and the labels in which linked rows differ."""
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
    _, first, at = np.unique(rows["group"].to_numpy(), return_index=True, return_inverse=True)
    part = rows["part"].to_numpy()
    seen = rows["seen"].to_numpy()
    return rows["id"].to_numpy(), registers, first[at], [seen] if part.min() == part.max() else [seen, part]


def _tied(ids: np.ndarray, before: np.ndarray, group: np.ndarray) -> pa.Table:
    """A link for each group that was merged into another."""
    merged = np.flatnonzero((group != before) & (before == np.arange(len(ids))))
    return pa.table({"a": pa.array(ids[merged], pa.int64()), "b": pa.array(ids[group[merged]], pa.int64())})


def _alike(members: DataFrame, similarity: int) -> DataFrame:
    """Links that hold together all members whose sketches allow a link."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, registers, before, apart = _columns(rows)
        group = before.copy()
        for i, other in look_alikes(registers, rows["n"].to_numpy(), group, apart, similarity):
            joined = np.unique(np.append(group[other], group[i]))
            group[np.isin(group, joined)] = joined[0]
        return _tied(ids, before, group)

    return _in_pairs(_dealt(members, BLOCK_SKETCHES)).groupBy("family", "first", "second").applyInArrow(compare, "a long, b long")


def _undecided(members: DataFrame, similarity: int) -> DataFrame:
    """Keys of members whose sketches allow a link with another group."""

    def compare(rows: pa.Table) -> pa.Table:
        ids, registers, group, apart = _columns(rows)
        found = np.zeros(len(ids), bool)
        for i, other in look_alikes(registers, rows["n"].to_numpy(), group, apart, similarity):
            found[i] = found[other] = True
        return pa.table({"id": pa.array(ids[found], pa.int64())})

    return _in_pairs(_dealt(members, BLOCK_SKETCHES)).groupBy("family", "first", "second").applyInArrow(compare, "id long").distinct()


def _confirmed(tasks: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Links ``a`` and ``b`` between groups, confirmed by full sets: enough to hold all linked groups together."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, registers, before, apart = _columns(rows)
        group = before.copy()
        link_sets([shingles(t) for t in rows["text"].to_pylist()], registers, group, apart, similarity)
        return _tied(ids, before, group)

    # The members grow with the table, so they are never broadcast.
    return tasks.hint("merge").join(texts, "id").groupBy("family", "first", "second").applyInArrow(compare, "a long, b long")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with their ``group`` by the links so far."""
    found = components(links).select(F.col("node").alias("id"), "component")
    return members.drop("group").join(found, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")


def _links(sets: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Confirmed links between sets: enough to hold each group of near copies together."""
    alone = {"group": F.col("id"), "seen": F.col("id")}  # nothing was compared yet
    members = stored(_candidates(sets, similarity).join(sets, "id").dropDuplicates(["id"]).withColumns(alone), "candidates")
    families = _families(_alike(members, similarity))
    members = stored(_dealt(members.drop("family").join(families, "id"), BLOCK_TEXTS, BLOCK_SHINGLES), "families")
    tasks = members.withColumns({"first": F.col("part"), "second": F.col("part")})
    links = stored(_confirmed(tasks, texts, similarity), "links-in-blocks")
    large = members.where("parts > 1").withColumn("seen", F.col("part").cast("long")).drop("part", "parts")
    if large.isEmpty():
        return links
    # One text of each group stands for it first; that joins most groups of a family.
    heads = _grouped(large, links).where("id = group")
    links = stored(links.union(_confirmed(_in_pairs(_dealt(heads, BLOCK_TEXTS, BLOCK_SHINGLES)), texts, similarity)), "links-of-heads")
    large = stored(_grouped(large, links), "large-families")
    rest = large.join(_undecided(large, similarity), "id", "left_semi")
    return links.union(_confirmed(_in_pairs(_dealt(rest, BLOCK_TEXTS, BLOCK_SHINGLES)), texts, similarity))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Each row's key with ``n_shingles``, ``component_id`` (least key of its
    group of near copies, its own if it has none) and ``kept``: whether it is
    that one.

    Keys are whole numbers that name documents: rows that repeat a key count
    as one document.  Rows without a key take part in no link, but belong to
    the group of a row with the same shingles.  Null, empty and blank texts
    have no shingles and link with nothing.  ``similarity`` is the least
    percentage of shared shingles that links two texts.
    """
    rows = stored(_sketched(docs, key, text), "sketches")
    sets = rows.where("n > 0 AND id IS NOT NULL").groupBy("content", "registers", "n").agg(F.min("id").alias("id"))
    found = components(_links(sets, docs.select(F.col(key).alias("id"), F.col(text).alias("text")), similarity))
    least = sets.select("content", "id").join(found.withColumnRenamed("node", "id"), "id", "left").select("content", F.coalesce("component", "id").alias("of_set"))
    own = F.when(F.col("n") > 0, F.col("of_set"))
    joined = rows.select("id", "n", "content").join(least, "content", "left").withColumn("component_id", F.coalesce(own, F.col("id")))
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the
    least key.  Rows without a key stay."""
    dropped = near_copies(docs, key, text, similarity).where("NOT kept").select(key).hint("merge")
    return docs.join(dropped, key, "left_anti").select(*docs.columns)


def documents_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Shingles, group and verdict of each document."""
    return near_copies(read_table(spark, base, "documents"))
