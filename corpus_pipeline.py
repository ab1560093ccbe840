"""Turn raw documents into an encoded training mix, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables, and returns a DataFrame.  Between stages the documents
are written to the shared run folder and read again, so a lost executor costs
only tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.llm import byte_bpe, exact_copies, mixing, near_copies, quality
from offerlake.llm.text import stored, superseded
from offerlake.sources.feeds import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80% of their five-word sequences."""
    return near_copies.drop_near_copies(docs, similarity=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources have their target shares."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids as column ``ids``."""
    return byte_bpe.encode(docs, byte_bpe.Merges(byte_bpe.read_ranks(byte_bpe.default_ranks())))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``.

    Once a stage's documents are written, those of the stage before and all
    intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    with superseded(spark) as delete_superseded:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            delete_superseded()
    return docs
