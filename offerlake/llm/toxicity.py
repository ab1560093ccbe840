"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits used as
letters become plain letters.  An Aho-Corasick automaton finds all lexicon
entries that begin a word, in one pass over the text, and ignores those inside
a harmless phrase.  The weights found are summed up and set against the length
of the text; a logistic curve turns both into a score from 0 to 1.

The lexicon is learned from labelled texts: word beginnings that are much more
frequent in toxic texts than in others.  Beginnings cover inflected forms.
Words too short for that are learned, and found, as whole words.  Harmless
phrases are learned as well: two words, one of them in the lexicon, that
clean texts use at least as much as toxic ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.slices import map_texts
from offerlake.llm.text import let, stored, whole, words
from offerlake.sources.feeds import read_table

#: Labelled texts used for learning at most; more are thinned out evenly.
MOST_LABELLED = 20_000
#: Texts that must hold an entry, and how much likelier it must be in toxic ones.
LEAST_TEXTS, LEAST_RATIO = 5, 8.0
#: Lengths of the word beginnings that may become entries; shorter entries are whole words.
BEGINNINGS = range(4, 11)

#: Letters of other scripts that look like Latin ones, and digits used as letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a",
}

_FOLD = str.maketrans(LOOK_ALIKES)
_WORD = regex.compile(r"\p{L}+")
_PHRASE = regex.compile(r"(?<!\p{L})(\p{L}+) (\p{L}+)")


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


def _outside(hits: list[tuple[int, float]], phrases: list[tuple[int, int]]) -> Iterator[float]:
    """Weights of the hits that don't begin in a phrase; both are in order of place."""
    following, covered = 0, -1
    for at, weight in hits:
        while following < len(phrases) and phrases[following][0] <= at:
            covered = max(covered, phrases[following][1])
            following += 1
        if at > covered:
            yield weight


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings and short whole words with weights, and harmless phrases (weight 0)."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = ()

    def matcher(self) -> Callable[[str], tuple[float, int]]:
        """The function from a text to the sum of its weights and its length in words."""
        found = ahocorasick.Automaton()
        for entry in {**self.weights, **dict.fromkeys(self.harmless, 0.0)}:
            found.add_word(entry, (len(entry), self.weights.get(entry, 0.0), entry in self.harmless))
        found.make_automaton()

        def match(text: str) -> tuple[float, int]:
            folded = fold(text)
            best: dict[int, float] = {}
            harmless: list[tuple[int, int]] = []
            for end, (length, weight, is_harmless) in found.iter(folded) if len(found) else ():
                start = end - length + 1
                if start and folded[start - 1].isalpha():
                    continue
                if length < BEGINNINGS.start and not is_harmless and folded[end + 1 : end + 2].isalpha():
                    continue
                if is_harmless:
                    if not folded[end + 1 : end + 2].isalpha():
                        harmless.append((start, end))
                else:
                    best[start] = max(weight, best.get(start, 0.0))
            return sum(_outside(sorted(best.items()), sorted(harmless))), folded.count(" ") + folded.count("\n") + 1

        return match


def _spread_out(labelled: DataFrame) -> DataFrame:
    """Labelled texts thinned out to the bound, with near copies mostly gone.

    Texts that share the least hash of their five-word windows are nearly
    equal; one of them stays, so that one often copied text can't fill the
    lexicon with its own words.
    """
    share = min(1.0, MOST_LABELLED / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def least(w: Column) -> Column:
        return F.array_min(F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, 5)])))

    return sample.groupBy(let(words(F.col("text")), least).alias("copy"), "toxic").agg(F.min("text").alias("text")).drop("copy")


def _one_sided(labelled: DataFrame, entries: Callable[[str], set[str]]) -> DataFrame:
    """Entries of the texts with the number of texts and of toxic texts that
    hold them, and ``ratio``: how much likelier they are in toxic ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: Counter[str] = Counter()
            toxic: Counter[str] = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = entries(fold(text))
                texts.update(own)
                if label:
                    toxic.update(own)
            yield pa.RecordBatch.from_pydict({"entry": list(texts), "texts": list(texts.values()), "toxic": [toxic[e] for e in texts]})

    n, n_toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = labelled.select("text", "toxic").mapInArrow(run, "entry string, texts long, toxic long").groupBy("entry").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    return counts.withColumn("ratio", (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("texts") - F.col("toxic") + 0.5) / (n - n_toxic + 1)))


def _beginnings(folded: str) -> set[str]:
    found = set(_WORD.findall(folded))
    return {w[:n] for w in found for n in BEGINNINGS if n <= len(w)} | {w for w in found if len(w) < BEGINNINGS.start}


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Weigh word beginnings and short words by how much likelier they are in
    toxic texts, and find the phrases in which they are harmless.

    Both lists are bounded by what ``LEAST_TEXTS`` of the labelled texts share.
    """
    # One standard error less: rare entries must be the more one-sided.
    weight = F.log("ratio") - 1 / F.sqrt("toxic")
    strong = _one_sided(labelled, _beginnings).where(F.col("toxic") >= LEAST_TEXTS).select("entry", weight.alias("weight")).where(F.col("weight") > math.log(LEAST_RATIO))
    weights = {r["entry"]: r["weight"] for r in strong.orderBy("entry").collect()}

    def phrases(folded: str) -> set[str]:
        def listed(word: str) -> bool:
            return word in weights if len(word) < BEGINNINGS.start else any(word[:n] in weights for n in BEGINNINGS)

        found = _PHRASE.findall(folded, overlapped=True)
        known = {word: listed(word) for word in {w for pair in found for w in pair}}
        return {f"{a} {b}" for a, b in found if known[a] or known[b]}

    mild = _one_sided(labelled, phrases).where((F.col("texts") - F.col("toxic") >= LEAST_TEXTS) & (F.col("ratio") <= 1))
    return Lexicon(weights, tuple(r["entry"] for r in mild.orderBy("entry").collect()))


def match_lexicon(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "features") -> DataFrame:
    """Add ``into``: the log of the weights found in each text, and of their share of its length."""

    def prepare() -> Callable[[list[str]], pa.Array]:
        match = lexicon.matcher()

        def features(texts: list[str]) -> pa.Array:
            found = map(match, texts)
            return pa.array([[math.log1p(total), math.log1p(100 * total / length)] for total, length in found], pa.list_(pa.float64()))

        return features

    return map_texts(docs, text, into, T.ArrayType(T.DoubleType()), prepare)


@dataclass(frozen=True)
class Scorer:
    """A lexicon with the curve that turns what it finds into a score."""

    lexicon: Lexicon
    factors: tuple[float, ...]
    intercept: float

    def score(self, docs: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """Add ``into``: the toxicity of each text, from 0 to 1.

        Null and empty texts hold no entry and get the lowest score.  Equal
        texts get equal scores.  A column of that name is replaced.
        """
        matched = match_lexicon(docs, self.lexicon, text, into)
        total = sum((F.lit(f) * F.get(into, F.lit(i)) for i, f in enumerate(self.factors)), F.lit(self.intercept))
        return matched.withColumn(into, 1 / (1 + F.exp(-total)))


def learn(labelled: DataFrame) -> Scorer:
    """Learn a scorer from rows with ``text`` and ``toxic`` (0 or 1).

    Rows without a text or label don't count.  Without any toxic or any clean
    row there is nothing to learn, and all texts get the score 0.
    """
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    sample = stored(_spread_out(known), "toxicity-labelled")
    if sample.select("toxic").distinct().count() < 2:
        return Scorer(Lexicon({}), (0.0, 0.0), -40.0)
    lexicon = learn_lexicon(sample)
    matched = match_lexicon(sample, lexicon).repartition(1).sortWithinPartitions("toxic", "features")  # always summed up in the same order
    rows = matched.select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"))
    curve = LogisticRegression(regParam=0.001).fit(rows)
    return Scorer(lexicon, tuple(float(f) for f in curve.coefficients), float(curve.intercept))


def documents_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and verdict of each document.

    Every fifth document by the checksum of its id is held out: its label
    takes no part in learning, so it can serve to measure the scorer.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "toxic").where(~held_out)
    scored = learn(docs.join(labels, "doc_id")).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
