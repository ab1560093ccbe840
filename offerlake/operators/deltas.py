"""A table of keyed rows that streaming jobs revise, written in proportion to the change.

Every micro-batch adds the rows that it changed as a partition ``epoch`` of its
own; a repeated micro-batch replaces its partition.  Readers take the latest
row of each key, or in a table of sums what its rows add up to.  Now and then
these are written out as a new base, so that readers need few partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources import storage
from offerlake.sources.sinks import read_own, write_table

#: Micro-batches between two bases.
COMPACT_AFTER = 50


class KeyedDeltas:
    """The table under ``root`` with the columns of ``schema``.

    ``keys`` name a row, nulls included.  Rows are laid out by the first key,
    so filter by that one to read little.  With ``sums``, a micro-batch's rows
    are added to earlier ones of their keys instead of replacing them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], compact_after: int = COMPACT_AFTER, sums: bool = False):
        self.spark, self.root, self.schema, self.keys, self.compact_after = spark, root.rstrip("/"), f"{schema}, epoch int", keys, compact_after
        self.sums = sums

    def _base(self) -> int:
        """The last micro-batch that the current base covers."""
        return max((int(name) for name in storage.list_names(self.spark, f"{self.root}/_bases") if name.isdigit()), default=-1)

    def read_dated(self, until: int | None = None, together: list[str] | None = None) -> DataFrame:
        """The row of each key and the last micro-batch ``epoch`` that changed it.

        ``together`` names keys whose rows are wanted in one partition, as for
        a window over them, which then needs no shuffle of its own.  Rows are
        always shuffled before they are merged: most keys have a single row, so
        merging each split where it is read would hold all of it in memory.
        """
        base = self._base()
        rows = read_own(self.spark, self.root, self.schema).where(F.col("epoch") > base)
        if until is not None:
            rows = rows.where(F.col("epoch") <= until)
        if base >= 0:
            rows = rows.unionByName(read_own(self.spark, f"{self.root}/_base_{base}", self.schema))
        rows = rows.repartition(*(together or self.keys))
        values = [f for f in rows.schema.fields if f.name not in (*self.keys, "epoch")]
        merged = [(F.sum(f.name).cast(f.dataType) if self.sums else F.max_by(f.name, "epoch")).alias(f.name) for f in values]
        return rows.groupBy(*self.keys).agg(*merged, F.max("epoch").alias("epoch"))

    def read(self, until: int | None = None) -> DataFrame:
        """The row of each key, after micro-batch ``until`` if that is given."""
        return self.read_dated(until).drop("epoch")

    def changed(self, epoch: int) -> DataFrame:
        """The rows that micro-batch ``epoch`` added."""
        return read_own(self.spark, self.root, self.schema).where(F.col("epoch") == epoch)

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Add the rows that micro-batch ``epoch`` changed."""
        (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.root))
        if epoch - self._base() >= self.compact_after:
            self.compact(epoch)

    def compact(self, epoch: int) -> None:
        """Write the rows of all keys as the new base; it counts once its marker is there."""
        write_table(self.read_dated(epoch).repartitionByRange(self.keys[0]), f"{self.root}/_base_{epoch}")
        storage.write_text(self.spark, f"{self.root}/_bases/{epoch}", "")
