"""Offer (value proposition) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_offer(text: Column | str) -> Column:
    """Offer text without surrounding white space, lower-cased.

    Used only to *find* spellings of the same offer; jobs compare offers
    exactly unless they say otherwise.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
