"""Column helpers shared by the text jobs.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.  A null text counts as the empty text.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.session import scratch_dir
from offerlake.sources.storage import remove_own

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Folders that ``stored`` has written inside the current ``superseded`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def whole(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` uses it, also inside further lambda functions."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    ``lower`` does the same, faster, for texts without other letters.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared run folder and read back.

    This cuts the lineage: what follows neither repeats the work nor depends
    on the executors that did it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def superseded(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Give a function that deletes what ``stored`` wrote so far inside this
    block, apart from the latest table.

    Call it only when nothing but that table is read any more.
    """
    written: list[str] = []
    outer = _written.set(written)

    def delete() -> None:
        while len(written) > 1:
            remove_own(spark, written.pop(0))

    try:
        yield delete
    finally:
        _written.reset(outer)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
