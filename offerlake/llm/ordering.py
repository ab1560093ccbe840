"""Number the rows of a whole table in order, without a single sorting task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.text import free_name, stored

_ROW_BITS = 33  # monotonically_increasing_id: partition above, row in the partition below


def numbered(df: DataFrame, order: list[Column], into: str, within: str | None = None) -> DataFrame:
    """Add ``into``: the row's place in the given order, from 0.

    With ``within``, places start anew for each value of that column (null is
    a value too), which must come first in ``order``.  Rows are dealt out by
    range and sorted within each range; only the number of rows of each range
    is summed up over the table.  The numbered rows are stored, so that they
    keep their places when a task runs again.  Rows that tie get places in
    any order.
    """
    at, part, first = (free_name(df, n) for n in ("row_at", "row_part", "row_first"))
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id())
    rows = stored(placed.withColumn(part, F.shiftright(at, _ROW_BITS)), "numbered")
    group = [within] if within else []
    sizes = rows.groupBy(part, *group).agg(F.count(F.lit(1)).alias("rows"), F.min(at).alias("start"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("start")
    offsets = sizes.select(F.col(part).alias("of_part"), *[F.col(g).alias("of_group") for g in group], offset.alias(first))
    same = F.col(part) == F.col("of_part")
    if within:
        same &= rows[within].eqNullSafe(F.col("of_group"))
    joined = rows.join(offsets, same, "left").withColumn(into, F.col(at) + F.col(first))
    return joined.drop(at, part, first, "of_part", "of_group")
