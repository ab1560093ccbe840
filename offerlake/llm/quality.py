"""Reject poor texts by rules, cheapest and most selective first.

A text is kept when no rule rejects it, so the order of the rules changes
only the work.  The order is chosen from a small sample: each rule's running
time and the share of texts it rejects are measured, and the rules run by
rejections per second of work.  What a job takes without any rule is deducted.  A text rejected by one rule is not tested by
the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.text import free_name, let, whole, words
from offerlake.sources.feeds import read_table

#: A rule takes a text and its words and tells whether to reject the text.
Rule = Callable[[Column, Column], Column]

SYMBOLS = "[#*$%&|<>]"
#: Texts read to estimate costs and selectivities.  They decide the order of the rules, never a verdict.
SAMPLE_ROWS = 500
#: Longest text in that sample, so that it stays small whatever the corpus holds.
SAMPLE_CHARS = 20_000
#: Times that each sampled text is tested, so that the tests take longer than starting the job.
SAMPLE_REPEATS = 4


def repeated_words(w: Column) -> Column:
    """Number of words inside a window of three words that occurs twice or
    more in the text, the first occurrence included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(p: Column) -> Column:
            return F.filter(p, lambda x, i: x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"]))

        places = F.flatten(F.transform(let(placed, twins), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.size(F.array_distinct(places))

    def counted(w: Column) -> Column:
        windows = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))

    return let(w, counted)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def word_chars(w: Column) -> Column:
    return F.length(F.array_join(w, ""))


def too_short(n_words: Column) -> Column:
    return n_words < 50


def too_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return 100 * n_repeated > 50 * n_words


def too_symbolic(n_symbols: Column, n_words: Column) -> Column:
    return 10 * n_symbols > n_words


def too_many_twin_lines(n_twins: Column, text: Column) -> Column:
    """More than three in ten lines repeat an earlier one."""
    return 10 * n_twins > 3 * (1 + F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))))


def odd_word_length(n_chars: Column, n_words: Column) -> Column:
    """Words of fewer than 2 or more than 15 characters on average."""
    return (n_chars < 2 * n_words) | (n_chars > 15 * n_words)


def shouting(text: Column) -> Column:
    """More than half of all characters are capitals from A to Z."""
    return 2 * F.regexp_count(text, F.lit("[A-Z]")) > F.length(text)


#: The rules on the text itself.
RULES: dict[str, Rule] = {
    "too_short": lambda t, w: too_short(F.size(w)),
    "too_repetitive": lambda t, w: too_repetitive(repeated_words(w), F.size(w)),
    "too_symbolic": lambda t, w: too_symbolic(symbols(t), F.size(w)),
    "too_many_twin_lines": lambda t, w: too_many_twin_lines(repeated_lines(t), t),
    "odd_word_length": lambda t, w: odd_word_length(word_chars(w), F.size(w)),
    "shouting": lambda t, w: shouting(t),
}
#: The same rules for rows that hold the measures as columns.
MEASURED_RULES: dict[str, Rule] = {
    "too_short": lambda t, w: too_short(F.col("n_words")),
    "too_repetitive": lambda t, w: too_repetitive(F.col("n_repeat_words"), F.col("n_words")),
    "too_symbolic": lambda t, w: too_symbolic(F.col("n_symbols"), F.col("n_words")),
    "too_many_twin_lines": lambda t, w: too_many_twin_lines(F.col("n_dup_lines"), t),
    "odd_word_length": lambda t, w: odd_word_length(F.col("word_chars"), F.col("n_words")),
    "shouting": lambda t, w: shouting(t),
}


def ordered(docs: DataFrame, rules: Mapping[str, Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, by rejections per second of work on a sample."""
    # ``head`` reads no more partitions than it needs.
    rows = docs.where(F.length(whole(text)) <= SAMPLE_CHARS).head(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, docs.schema).persist()
    repeated = sample.withColumn(free_name(docs, "again"), F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

    def tested(rule: Rule) -> tuple[int, float]:
        rejected = F.count_if(let(words(whole(text)), lambda w: rule(whole(text), w)))
        seconds, n = [], 0
        for _ in range(3):  # the first run also compiles the expression
            began = time.monotonic()
            n = repeated.agg(rejected).first()[0]
            seconds.append(time.monotonic() - began)
        return n, min(seconds)

    try:
        sample.count()
        idle = tested(lambda _, w: F.size(w) < 0)[1]
        found = {name: tested(rule) for name, rule in rules.items()}
    finally:
        sample.unpersist()
    value = {name: n / max(seconds - idle, idle / 100) for name, (n, seconds) in found.items()}
    return sorted(rules, key=lambda name: (-value[name], name))


def cascade(docs: DataFrame, rules: Mapping[str, Rule], text: str = "text", word_list: Column | None = None) -> Column:
    """Whether a text passes all ``rules``, tested in the order chosen on a
    sample and no further than the first rejection.

    ``word_list`` replaces the text's words for rules that don't need them.
    """
    order = ordered(docs, rules, text)

    def verdict(w: Column) -> Column:
        case = F.when(F.lit(False), F.lit(False))
        for name in order:
            case = case.when(rules[name](whole(text), w), F.lit(False))
        return case.otherwise(F.lit(True))

    return let(words(whole(text)) if word_list is None else word_list, verdict)


def keep_good(docs: DataFrame, text: str = "text", rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, unchanged.

    Null and empty texts have no words and are rejected.  Equal texts get
    equal verdicts, so repeated rows stay or go together.
    """
    return docs.where(cascade(docs, rules, text)) if docs.columns else docs


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use, replacing columns of these names:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``."""
    of_words = let(words(whole(text)), lambda w: F.struct(F.size(w).alias("n"), word_chars(w).alias("chars"), repeated_words(w).alias("repeated")))
    held = free_name(docs, "of_words")
    measures = {
        "n_words": F.col(held)["n"],
        "word_chars": F.col(held)["chars"],
        "n_symbols": symbols(whole(text)),
        "n_dup_lines": repeated_lines(whole(text)),
        "n_repeat_words": F.col(held)["repeated"],
    }
    return docs.withColumn(held, of_words).withColumns({k: v.cast("long") for k, v in measures.items()}).drop(held)


def documents_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict per document: ``base_failed`` for texts that are
    too short or too repetitive, ``kept`` for those that pass every rule."""
    measured = with_measures(read_table(spark, base, "documents").select("doc_id", "text"))
    failed = too_short(F.col("n_words")) | too_repetitive(F.col("n_repeat_words"), F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & cascade(measured, MEASURED_RULES, word_list=F.array())).alias("kept"),
    )
