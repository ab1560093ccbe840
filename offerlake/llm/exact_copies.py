"""Find texts that are equal but for the case of A to Z, and keep one of each.

Copies are combined in three steps, so that no task ever gets more than a few
rows of one text, however often it occurs: within each input partition, then
within salted groups, then over the salts.  Every step groups by the whole
content beside its digest.  Only the finished groups go back to the single
rows by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.text import ascii_lower, free_name, whole
from offerlake.sources.feeds import read_table

#: Groups into which the partitions' copies of one text are merged first.
SALTS = 32


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct content: ``digest``, ``keep`` (largest key, null
    if all are null) and ``copies`` (number of rows)."""
    content = docs.select(F.col(key).alias("id"), ascii_lower(whole(text)).alias("content"))
    keyed = content.select("id", "content", F.sha2("content", 256).alias("digest"), (F.spark_partition_id() % SALTS).alias("salt"))
    salted = keyed.groupBy("digest", "content", "salt").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("copies"))
    return salted.groupBy("digest", "content").agg(F.max("keep").alias("keep"), F.sum("copies").alias("copies")).drop("content")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key with its group: ``keep_id`` (the key that stays, the
    largest), ``group_size``, ``kept`` and ``text_sha256``.

    Null counts as the empty text, and all empty texts are one group.  Rows
    that repeat the winning key with the same text are all marked as kept;
    :func:`drop_copies` leaves one of them.
    """
    rows = docs.select(key, F.sha2(ascii_lower(whole(text)), 256).alias("text_sha256"))
    found = groups(docs, key, text).select(F.col("digest").alias("text_sha256"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"))
    marked = rows.join(found, "text_sha256", "left")
    return marked.select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: one row for each distinct text,
    that with the largest key.  Of rows that also repeat the key, any one stays."""
    digest, own = free_name(docs, "digest"), free_name(docs, "own_key")
    named = F.coalesce(F.col(key).cast("string"), F.lit("none"))
    winners = groups(docs, key, text).select(F.col("digest").alias(digest), F.coalesce(F.col("keep").cast("string"), F.lit("none")).alias(own))
    rows = docs.withColumn(digest, F.sha2(ascii_lower(whole(text)), 256)).withColumn(own, named)
    # Both steps deal the rows out by the same two columns, so the texts move once.
    return rows.join(winners, [digest, own], "left_semi").dropDuplicates([digest, own]).select(*docs.columns)


def documents_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the copy that stays, its group's size and the digest of its text."""
    return mark_copies(read_table(spark, base, "documents"))
