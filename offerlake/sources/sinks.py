"""Writers and readers for layer tables.

Parquet is the default layer format.  CSV and JSON lines are offered for
exchange: CSV uses RFC 4180 quoting (a doubled quote escapes a quote) and
keeps leading and trailing spaces; maps and structs are not CSV types, so
they travel as JSON text cells and are parsed back on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from offerlake.sources.storage import exists

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def clustered(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the rows of a partition together, so that each partition
    gets few files; Spark splits those that are large."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for."""
    clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_own(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that this library writes, also before it has any file."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``, whatever the session's overwrite mode."""
    if partition_by:
        writer = clustered(df, partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Map and struct columns replaced by their JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv_with_json_cells(df: DataFrame, path: str) -> None:
    """CSV with a header; nested cells become JSON text."""
    write_table(nested_as_json(df), path, "csv")


def read_csv_with_json_cells(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_csv_with_json_cells` back into ``schema``."""
    text_schema = StructType(
        [
            f if not isinstance(f.dataType, (MapType, StructType)) else StructField(f.name, StringType(), True)
            for f in schema.fields
        ]
    )
    raw = spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (MapType, StructType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def write_jsonl(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row, NULL fields kept as ``null``."""
    write_table(df, path, "json")
