"""Date expressions.

Feed dates arrive as text: ``yyyy-MM-dd``, sometimes followed by a time of
day.  Every job reads the first ten characters as a calendar date, strictly,
so a malformed text becomes NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def day_of(text: Column | str) -> Column:
    """First ten characters of a date text, parsed strictly as a date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.substring(c, 1, 10), DATE_FORMAT)


def day_text(day: Column | str) -> Column:
    """A date rendered as ``yyyy-MM-dd``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, DATE_FORMAT)


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "week")


def iso_week(day: Column | str) -> Column:
    """ISO 8601 week number (1-53)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.weekofyear(c)


def iso_year(day: Column | str) -> Column:
    """ISO 8601 week-based year of ``day``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.extract(F.lit("YEAROFWEEK"), c).cast("int")


def text_day_between(text: Column | str, lo: dt.date, hi: dt.date) -> Column:
    """Prefilter on the raw date text that Parquet can push down.

    For every text whose first ten characters form a canonical date in
    ``[lo, hi]`` the text also lies in ``['lo', 'hi+1')`` by string order,
    so this never drops a row the exact date test keeps.  It only lets the
    scan skip row groups; pair it with the exact test on :func:`day_of`.
    """
    c = F.col(text) if isinstance(text, str) else text
    upper = (hi + dt.timedelta(days=1)).isoformat()
    return (c >= F.lit(lo.isoformat())) & (c < F.lit(upper))


def monday_of(day: dt.date) -> dt.date:
    """Monday of the ISO week holding ``day``."""
    return day - dt.timedelta(days=day.weekday())
