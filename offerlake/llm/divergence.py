"""Audit how much the sources of each language differ in their words.

Every task turns its texts into partial word counts with Arrow's own column
functions.  Spark deals the partial counts out in shards of words, which merge
them by column and drop rare words.  Once all shares are known, each shard
computes what its words add to the distance between any two sources, and which
words a source uses more than its language does.

All numbers are whole: a word's share of a source, or of a language, is
counted in billionths, and the distance of two shares ``p`` and ``q`` is
``(p - q)^2 / (p + q)``, rounded down.  Reruns therefore agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.llm.slices import slices
from offerlake.llm.text import stored, whole
from offerlake.sources.feeds import read_table

#: What separates words: every ASCII character that isn't a letter.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a word for it to count.
LEAST_DOCS = 10
#: Most typical words reported for each source.
TYPICAL_WORDS = 10
#: Shares are counted in this many parts.
PARTS = 1_000_000_000

#: Bytes of text counted at once, unless one text is longer.
COUNTED_BYTES = 32_000_000
#: Counts in a shard of words, on average.
SHARD_ROWS = 250_000
#: Cells of a table of words by sources that are compared at once.
COMPARED_CELLS = 2_000_000

_COUNTS_DDL = "lang string, source string, term string, n long, docs long"
_WORDS_DDL = "lang string, source string, term string, n long, lang_n long, first boolean"
_DISTANCES_DDL = "lang string, source string, part string, item string, value long"


def _counted(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.RecordBatch:
    """Words of each language and source: how often they occur and in how many
    texts.  The empty word stands for the source itself."""
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    width = len(sources.dictionary)
    group_of = pc.add(pc.multiply(langs.indices.cast("int64"), width), sources.indices.cast("int64"))
    found = pc.split_pattern_regex(pc.ascii_lower(texts), GAPS)
    terms = pc.list_flatten(found).dictionary_encode()
    each = pa.table({"text": pc.list_parent_indices(found), "term": terms.indices}).group_by(["text", "term"], use_threads=False).aggregate([([], "count_all")])
    each = each.append_column("group", pc.take(group_of, each["text"]))
    sums = each.group_by(["group", "term"], use_threads=False).aggregate([("count_all", "sum"), ([], "count_all")])
    names = terms.dictionary.take(sums["term"].combine_chunks())
    words = pa.table({"group": sums["group"], "term": names, "n": sums["count_all_sum"], "docs": sums["count_all"]}).filter(pc.not_equal(names, ""))
    whole_groups = pa.table({"group": group_of}).group_by("group", use_threads=False).aggregate([([], "count_all")])
    markers = pa.table({"group": whole_groups["group"], "term": pa.repeat("", len(whole_groups)), "n": whole_groups["count_all"], "docs": whole_groups["count_all"]})
    rows = pa.concat_tables([words, markers]).combine_chunks()
    group = rows["group"].to_numpy()
    return pa.RecordBatch.from_pydict({
        "lang": langs.dictionary.take(pa.array(group // width)), "source": sources.dictionary.take(pa.array(group % width)),
        "term": rows["term"].combine_chunks(), "n": rows["n"].combine_chunks(), "docs": rows["docs"].combine_chunks()})


def _merged(shard: pa.Table) -> pa.Table:
    """Add up a shard's partial counts and drop the rare words of each language."""
    sums = shard.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")]).combine_chunks()
    lang, term = (sums[c].combine_chunks().dictionary_encode() for c in ("lang", "term"))
    word = lang.indices.to_numpy().astype(np.int64) * len(term.dictionary) + term.indices.to_numpy()
    _, first, of = np.unique(word, return_index=True, return_inverse=True)
    n, docs = np.zeros((2, len(first)), np.int64)
    np.add.at(n, of, sums["n_sum"].to_numpy())
    np.add.at(docs, of, sums["docs_sum"].to_numpy())
    is_first = np.zeros(len(sums), bool)
    is_first[first] = True
    found = pa.table({"lang": sums["lang"], "source": sums["source"], "term": sums["term"], "n": sums["n_sum"], "lang_n": n[of], "first": is_first})
    return found.filter(pc.or_(pc.equal(sums["term"], ""), pa.array(docs[of] >= LEAST_DOCS)))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each source uses each word that isn't rare in its language.

    Takes rows with ``text``, ``lang`` and ``source``.  ``lang_n`` is the number
    over all sources, ``first`` marks one row of each word of a language.  Each
    source also has a row with the empty word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(pc.binary_length(batch.column(0)).to_pylist(), COUNTED_BYTES):
                yield _counted(*(column.slice(a, b - a) for column in batch.columns))

    partial = stored(docs.select(whole("text"), whole("lang"), whole("source")).mapInArrow(run, _COUNTS_DDL), "divergence-counts")
    shard = F.pmod(F.xxhash64("lang", "term"), F.lit(partial.count() // SHARD_ROWS + 1))
    return partial.groupBy(shard.alias("shard")).applyInArrow(_merged, _WORDS_DDL)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A word's share in parts, as if each word had occurred twice more."""
    above, below = (n + 2).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"), (total + 2 * terms).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", above, below) + 1)


def _distances(key: tuple, words: pa.Table, groups: pa.Table) -> pa.Table:
    """What one shard of a language's words adds to each pair of sources, and
    the most typical words of each source among them."""
    names = groups["source"].combine_chunks()
    at = pc.index_in(words["source"], value_set=names).to_numpy()
    term = words["term"].combine_chunks().dictionary_encode()
    term_at, p, q = term.indices.to_numpy(), words["p"].to_numpy(), words["q"].to_numpy()
    without = groups["p"].fill_null(1).to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    by_term = np.argsort(term_at, kind="stable")
    step = max(1, COMPARED_CELLS // len(names))
    for first in range(0, len(term.dictionary), step):
        rows = by_term[slice(*np.searchsorted(term_at[by_term], [first, first + step]))]
        shares = np.repeat(without[:, None], min(step, len(term.dictionary) - first), axis=1)
        shares[at[rows], term_at[rows] - first] = p[rows]
        for i in range(len(names) - 1):
            own, others = shares[i], shares[i + 1 :]
            sums[i, i + 1 :] += ((own - others) ** 2 // (own + others)).sum(axis=1)
    sums += sums.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    pairs = pa.table({"source": names.take(pa.array(one)), "part": pa.repeat("pair", len(one)), "item": names.take(pa.array(other)), "value": sums[one, other]})

    above = pa.array(p > q)
    typical = pa.table({"source": words["source"], "part": pa.repeat("term", len(p)), "item": words["term"], "value": (p - q) ** 2 // (p + q)}).filter(above)
    typical = typical.sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
    owner = typical["source"].combine_chunks().dictionary_encode().indices.to_numpy()
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    found = pa.concat_tables([pairs, typical.filter(pa.array(place < TYPICAL_WORDS))])
    return found.add_column(0, "lang", pa.repeat(key[0].as_py(), len(found)).cast("string"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and their typical words.

    Takes rows with ``text``, ``lang`` and ``source``; null counts as the empty
    text in all three, and other columns play no part.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: part ``pair`` has
    each other source of the language with its distance, part ``term`` the
    words that the source uses most above the language's share.  Equal values
    rank by item.  Without words, as with empty texts only, all distances are
    0.  Work and result grow with the square of a language's sources.
    """
    kept = stored(word_counts(docs), "divergence-words")
    is_term, of_lang = F.col("term") != "", Window.partitionBy("lang")
    groups = kept.groupBy("lang", "source").agg(F.sum(F.when(is_term, F.col("n")).otherwise(0)).alias("total"), F.count_if(is_term & F.col("first")).alias("firsts"))
    groups = groups.select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"), F.sum("firsts").over(of_lang).alias("terms"))
    groups = stored(groups, "divergence-sources")

    shards = kept.count() // SHARD_ROWS + 1
    words = kept.where(is_term).join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(shards).cast("long")).alias("shard"), "source", "term",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "source", _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    found = words.groupBy("lang", "shard").cogroup(absent.groupBy("lang", "shard")).applyInArrow(_distances, _DISTANCES_DDL)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TYPICAL_WORDS))


def documents_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Distances and typical words of the sources of all documents."""
    return source_divergence(read_table(spark, base, "documents"))
