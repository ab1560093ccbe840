"""The reporting calendar.

The *anchor* is the Monday of the ISO week holding the newest print day.
The *last week* runs from the anchor to anchor+6 and the *history* is the
``history_days`` (21) days before the anchor.  The anchor is a single value,
found with one aggregate over the prints' day column and then used as a
literal, so later filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import day_of, monday_of, text_day_between

HISTORY_DAYS = 21


@dataclass(frozen=True)
class Periods:
    anchor: dt.date
    history_days: int = HISTORY_DAYS

    @property
    def last_start(self) -> dt.date:
        return self.anchor

    @property
    def last_end(self) -> dt.date:
        return self.anchor + dt.timedelta(days=6)

    @property
    def history_start(self) -> dt.date:
        return self.anchor - dt.timedelta(days=self.history_days)

    @property
    def history_end(self) -> dt.date:
        return self.anchor - dt.timedelta(days=1)


def newest_day(raw: DataFrame, column: str = "day") -> dt.date | None:
    """Newest parsed day of a raw feed (one distributed aggregate)."""
    return raw.select(F.max(day_of(column)).alias("m")).first()["m"]


def periods_for(prints_raw: DataFrame, anchor: dt.date | None = None, history_days: int = HISTORY_DAYS) -> Periods:
    """Calendar for a run; ``anchor`` defaults to the newest print's Monday."""
    if anchor is None:
        newest = newest_day(prints_raw)
        if newest is None:
            raise ValueError("prints hold no dated row, so there is no last week")
        anchor = monday_of(newest)
    return Periods(anchor, history_days)


def between(conformed: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows of a conformed feed dated ``lo`` to ``hi`` inclusive.

    The raw-text prefilter lets Parquet skip row groups; the date test is the
    exact one.
    """
    return conformed.where(text_day_between("day_text", lo, hi) & F.col("day").between(F.lit(lo), F.lit(hi)))


def period_label(day: Column, p: Periods) -> Column:
    """'last' for the last week, 'last-3' for the history, else NULL."""
    return (
        F.when(day.between(F.lit(p.last_start), F.lit(p.last_end)), F.lit("last"))
        .when(day.between(F.lit(p.history_start), F.lit(p.history_end)), F.lit("last-3"))
    )
