"""The three input feeds and their conformed projections.

``prints`` and ``taps`` share the shape ``day STRING, event_data
STRUCT<position BIGINT, value_prop STRING>, user_id BIGINT``; ``pays`` is
``pay_date STRING, total DECIMAL(18,2), user_id BIGINT, value_prop STRING``.
Conformed projections parse the day and lift the offer out of the payload;
they are plain projections, so Catalyst prunes the scan to the columns a job
uses and pushes filters below them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import day_of
from offerlake.sources import storage

PRINT_DDL = "day STRING, event_data STRUCT<position: BIGINT, value_prop: STRING>, user_id BIGINT"
PAY_DDL = "pay_date STRING, total DECIMAL(18,2), user_id BIGINT, value_prop STRING"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
MONEY_WIDE = "decimal(38,2)"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under ``base``: ``base/name.fmt`` or ``base/name``."""
    path = f"{base.rstrip('/')}/{name}.{fmt}"
    if not storage.exists(spark, path):
        path = f"{base.rstrip('/')}/{name}"
    return spark.read.format(fmt).load(path)


def read_layer(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Every table of a layer folder, by name: each sub-folder (or
    ``name.fmt`` entry) is one table.  Reading is lazy."""
    tables = {}
    for entry in storage.list_names(spark, folder):
        if entry.startswith(("_", ".")):
            continue
        name = entry[: -len(fmt) - 1] if entry.endswith(f".{fmt}") else entry
        tables[name] = spark.read.format(fmt).load(f"{folder.rstrip('/')}/{entry}")
    return tables


@dataclass(frozen=True)
class Feeds:
    prints: DataFrame
    taps: DataFrame
    pays: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str, fmt: str = "parquet") -> "Feeds":
        return cls(
            read_table(spark, base, "prints", fmt),
            read_table(spark, base, "taps", fmt),
            read_table(spark, base, "pays", fmt),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"prints": self.prints, "taps": self.taps, "pays": self.pays}


def conform_views(raw: DataFrame) -> DataFrame:
    """Prints or taps as ``user_id, day DATE, value_prop, position, day_text``."""
    return raw.select(
        F.col("user_id"),
        day_of("day").alias("day"),
        F.col("event_data.value_prop").alias("value_prop"),
        F.col("event_data.position").alias("position"),
        F.col("day").alias("day_text"),
    )


def conform_pays(raw: DataFrame) -> DataFrame:
    """Pays as ``user_id, day DATE, value_prop, total, day_text``."""
    return raw.select(
        F.col("user_id"),
        day_of("pay_date").alias("day"),
        F.col("value_prop"),
        F.col("total").cast(MONEY).alias("total"),
        F.col("pay_date").alias("day_text"),
    )


def keyed(df: DataFrame) -> DataFrame:
    """Rows whose user, offer and day are all known."""
    return df.where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull() & F.col("day").isNotNull())
