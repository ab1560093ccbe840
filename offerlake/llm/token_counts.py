"""Count the tokens of texts, encoding each distinct text once for good.

Counts are kept in a cache table, keyed by the digest of the content and the
digest of the tokenizer.  A run looks up the digests of its texts, encodes
only the distinct texts that have no count yet, and appends their counts.
While few are new, only they leave the tasks that read them.
Another tokenizer, or another release of its library, has another digest and
so never reads wrong counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.slices import map_texts
from offerlake.llm.text import free_name, stored, whole
from offerlake.session import checkpoint_root
from offerlake.sources.feeds import read_table
from offerlake.sources.storage import exists

#: Documents with more tokens than this don't fit the model's context.
CONTEXT_TOKENS = 4096

#: New digests up to this number, some 20 MB, are sent to all tasks.
SENT_DIGESTS = 200_000

CACHE_DDL = "digest string, tokenizer string, n_tokens long"


def _encoded(texts: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_tokens`` to rows with column ``text``; begin and end tokens don't count."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[list[str]], pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        return lambda batch: pa.array([len(ids) for ids in processor.encode(batch, num_threads=1)], pa.int64())

    return map_texts(texts, "text", "n_tokens", T.LongType(), prepare)


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Counts in the cache for one tokenizer: ``digest`` and ``n_tokens``.

    Runs that overlap may have appended the same text twice; it counts once.
    """
    if not exists(spark, cache):
        return spark.createDataFrame([], "digest string, n_tokens long")
    rows = spark.read.schema(CACHE_DDL).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model_file: str, cache: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add ``into``: the number of tokens of each text under a sentencepiece model.

    ``cache`` is the folder of the cache table, made on first use.  The
    content is taken as it is, with null as the empty text: any further
    normalising could change its count.  Repeated rows stay, and a column that
    has the name ``into`` is replaced.  A task that runs again appends nothing
    twice, as counts enter the cache only when the whole write is committed.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    tokenizer = hashlib.sha256(model + sentencepiece.__version__.encode()).hexdigest()
    contents = docs.select(F.sha2(whole(text), 256).alias("digest"), whole(text).alias("text"))
    looked_up = stored(contents.select("digest").distinct().join(cached_counts(spark, cache, tokenizer), "digest", "left"), "looked-up-digests")
    new = looked_up.where(F.col("n_tokens").isNull()).select("digest")
    if n := new.count():
        if n == looked_up.count():
            misses = contents.distinct()
        elif n <= SENT_DIGESTS:
            misses = contents.join(F.broadcast(new), "digest", "left_semi").distinct()
        else:
            misses = contents.distinct().join(new, "digest", "left_semi")
        _encoded(misses, model).select("digest", F.lit(tokenizer).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    digest = free_name(docs, "digest")
    counts = cached_counts(spark, cache, tokenizer).withColumnsRenamed({"digest": digest, "n_tokens": into})
    return docs.withColumn(digest, F.sha2(whole(text), 256)).drop(into).join(counts, digest, "left").drop(digest)


def documents_token_counts(spark: SparkSession, base: str, model_file: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context.

    The model defaults to the 32k one in the folder that TOKENIZER_DIR names,
    the cache to the one that all runs share under ``spark.checkpoint.dir``.
    """
    model = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base, "documents").select("doc_id", "text", F.octet_length(whole("text")).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, model, cache or f"{checkpoint_root(spark)}/offerlake-token-counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
