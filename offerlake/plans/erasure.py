"""Erase all data of given users, from the feeds down to the raw landing text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.session import scratch_dir
from offerlake.sources.feeds import read_table
from offerlake.sources.sinks import write_table

USER_TABLES = ("prints", "taps", "pays", "pay_changes")
LINE_KEY = ["batch_id", "source_file", "line_no"]


def due_for_erasure(user_id: Column) -> Column:
    """The standing rule: positive ids of twelve digits that end in 00."""
    return user_id.between(10**11, 10**12 - 1) & (user_id % 100 == 0)


def numbers_in(lines: DataFrame) -> DataFrame:
    """Each whole run of digits in each line, once, as ``number``."""
    runs = F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))
    return lines.select(*LINE_KEY, F.explode(runs).alias("number"))


def users_due(tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """The users that the standing rule names, wherever they occur."""
    found = [t.select("user_id") for t in tables.values()] + [numbers_in(lines).select(F.col("number").try_cast("long").alias("user_id"))]
    return reduce(DataFrame.unionByName, [f.where(due_for_erasure(F.col("user_id"))) for f in found]).distinct()


def erase_users(tables: dict[str, DataFrame], lines: DataFrame, users: DataFrame, out: str) -> DataFrame:
    """Write all tables without the data of ``users`` (a column ``user_id``) to ``out``.

    Rows of these users go.  A landing line that holds one of the ids becomes
    empty, so that line numbers and counts still hold.  Returns the number of
    rows erased per user and table.  A list of users of any length will do,
    as they are only ever joined.
    """
    spark = lines.sparkSession
    write_table(users.where("user_id IS NOT NULL").select("user_id").distinct(), f"{out}/_users")
    users = spark.read.schema("user_id bigint").parquet(f"{out}/_users")
    receipts = []
    for name, table in tables.items():
        write_table(table.join(users, "user_id", "left_anti").select(table.columns), f"{out}/{name}")
        receipts.append(table.join(users, "user_id").select("user_id", F.lit(name).alias("table_name")))

    hits = numbers_in(lines).join(users.withColumn("number", F.col("user_id").cast("string")), "number")
    write_table(hits.select(*LINE_KEY, "user_id"), f"{out}/_hits")
    hits = spark.read.parquet(f"{out}/_hits")
    hit_lines = hits.select(*LINE_KEY, F.lit("").alias("emptied")).distinct()
    emptied = lines.join(hit_lines, LINE_KEY, "left").withColumn("line", F.coalesce("emptied", "line")).select(lines.columns)
    write_table(emptied, f"{out}/landing_lines")
    receipts.append(hits.select("user_id", F.lit("landing_lines").alias("table_name")))
    return reduce(DataFrame.unionByName, receipts).groupBy("user_id", "table_name").agg(F.count(F.lit(1)).alias("rows"))


def user_data_erasure(spark: SparkSession, base: str, out: str | None = None, users: DataFrame | None = None) -> DataFrame:
    """Erase ``users``, by default those the standing rule names, from all tables of ``base``."""
    tables, lines = {t: read_table(spark, base, t) for t in USER_TABLES}, read_table(spark, base, "landing_lines")
    return erase_users(tables, lines, users if users is not None else users_due(tables, lines), out or scratch_dir(spark, "erasure"))


# Reference statement (DuckDB) for the tests.
USER_DATA_ERASURE_SQL = r"""
WITH hit AS (
  SELECT 'prints' AS table_name, user_id FROM prints UNION ALL SELECT 'taps', user_id FROM taps
  UNION ALL SELECT 'pays', user_id FROM pays UNION ALL SELECT 'pay_changes', user_id FROM pay_changes
  UNION ALL SELECT 'landing_lines', CAST(n AS BIGINT) FROM (
    SELECT unnest(list_distinct(regexp_extract_all(line, '[0-9]+'))) AS n FROM landing_lines) WHERE length(n) = 12 AND n[1] <> '0'
)
SELECT user_id, table_name, count(*) AS rows FROM hit
WHERE user_id > 0 AND length(CAST(user_id AS VARCHAR)) = 12 AND user_id % 100 = 0 GROUP BY ALL
"""
