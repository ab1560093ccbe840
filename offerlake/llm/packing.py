"""Pack tokenised documents into as few training sequences as possible.

Documents become pieces of at most one sequence's length.  Which pieces share
a sequence depends only on how many there are of each length, so the packing
is worked out on that histogram, whose size doesn't grow with the corpus:

1. List the patterns of two or three lengths that fill a sequence exactly.
2. Fit how often each pattern is repeated to the histogram, by non-negative
   least squares, and round down.
3. Pack what is left with further patterns: the longest piece, then always
   the longest that still fits, repeated until one of its lengths runs out.

Spark then numbers the pieces by length, and each piece finds its sequence and
its place there from its number.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.byte_bpe import PATTERN, read_ranks
from offerlake.llm.ordering import numbered
from offerlake.llm.slices import slices
from offerlake.llm.text import free_name, stored
from offerlake.sources.feeds import read_table

SEQUENCE_TOKENS = 1024
#: Follows every document.
END_ID = 2
#: The one special token of the vocabulary, which texts may hold.
SPECIAL = "<|endoftext|>"

#: Bytes of text encoded at once, unless one text is longer.
ENCODED_BYTES = 4_000_000
#: The fast encoder runs out of stack on much longer runs of white space.
LONG_GAP = 100_000

#: The fit ends after so many rounds, or when no repeat count changes by a quarter.
FIT_ROUNDS = 2_000
#: Repeat counts set anew in each round.
FITTED_AT_ONCE = 64

Pattern = dict[int, int]


def _encoder(ranks: dict[bytes, int], definition: str) -> Callable[[str], np.ndarray]:
    """The function from a text to its token ids."""
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    patient: list[tokenizers.Tokenizer] = []
    gap = re.compile(rf"\s{{{LONG_GAP}}}")

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_GAP and gap.search(text):
            if not patient:
                patient.append(tokenizers.Tokenizer.from_str(definition))
            return np.array(patient[0].encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special={SPECIAL} if SPECIAL in text else set(), disallowed_special=())

    return encode


def token_pieces(docs: DataFrame, folder: str, text: str = "text", most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids, cut into pieces of at most ``most``.

    Returns the columns of ``docs`` but ``text`` and, in their stead, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (32-bit little-endian numbers, as training jobs map them).  Only documents
    of more ids are cut, and only the first piece is then shorter.  Null and
    empty texts are their end token alone.  Columns of ``docs`` that have one
    of the new names are replaced.

    ``folder`` holds the vocabulary, as ``byte_bpe_50k.tiktoken`` and ``.json``.
    """
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast((read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), file.read()))
    added = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    names = [f.name.lower() for f in docs.schema.fields]
    at = names.index(text.lower())
    kept = [i for i, name in enumerate(names) if i != at and name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*vocabulary.value)
        for batch in batches:
            texts, rest = batch.column(at).fill_null(""), batch.select(kept)
            for a, b in slices(pc.binary_length(texts).to_pylist(), ENCODED_BYTES):
                each = [np.append(encode(t), END_ID).astype("<u4") for t in texts.slice(a, b - a).to_pylist()]
                sizes = np.array([len(ids) for ids in each])
                pieces = -(-sizes // most)
                of = np.repeat(np.arange(len(each)), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[of] - most * (pieces[of] - 1 - piece)
                start = np.where(piece == 0, 0, end - most)
                ids = pa.array([each[i][s:e].tobytes() for i, s, e in zip(of.tolist(), start.tolist(), end.tolist())], pa.binary())
                columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start), ids]
                yield pa.RecordBatch.from_arrays([*rest.slice(a, b - a).take(pa.array(of)).columns, *columns], names=[*rest.schema.names, *added.names])

    return docs.mapInArrow(run, T.StructType([*(docs.schema.fields[i] for i in kept), *added.fields]))


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Two or three lengths that occur and fill a sequence, one pattern a row;
    of two lengths, the first is 0."""
    most = len(counts) - 1
    have = counts > 0
    found = []
    for a in [0, *(np.flatnonzero(have[1 : most // 3 + 1]) + 1).tolist()]:
        b = np.arange(max(a, 1), (most - a) // 2 + 1)
        b = b[have[b] & have[most - a - b]]
        found.append(np.stack([np.full(len(b), a), b, most - a - b], axis=1))
    return np.concatenate(found)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern, so that the lengths used come nearest
    to ``counts`` in the least-squares sense and no repeat is negative.

    Each round sets the repeats that matter most to their best value while all
    others stand, so few patterns are ever used.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    rest = counts.astype(float)
    rest[[0, -1]] = 0
    same = patterns[:, :, None] == patterns[:, None, :]
    norm = (same & (patterns > 0)[:, :, None]).sum(axis=(1, 2)).astype(float)
    for _ in range(FIT_ROUNDS):
        change = np.maximum(rest[patterns].sum(axis=1) / norm, -repeats)
        gain = np.abs(change) * np.sqrt(norm)
        best = np.argsort(-gain, kind="stable")[:FITTED_AT_ONCE]
        if gain[best[0]] < 0.25:
            break
        for j in best.tolist():
            step = max(rest[patterns[j]].sum() / norm[j], -repeats[j])
            repeats[j] += step
            np.subtract.at(rest, patterns[j], step)
            rest[0] = 0
    return repeats


def filled_patterns(counts: np.ndarray) -> Iterator[tuple[int, Pattern]]:
    """Pack all of ``counts``: the longest piece, then always the longest that
    still fits.  Every pattern uses up a length, so there are few."""
    left = counts.tolist()
    have = [length for length, n in enumerate(left) if n and length]
    while have:
        pattern = {have[-1]: 1}
        left[have[-1]] -= 1
        space = len(left) - 1 - have[-1]
        at = bisect_right(have, space) - 1
        while at >= 0:
            length = have[at]
            if times := min(space // length, left[length]):
                pattern[length] = pattern.get(length, 0) + times
                left[length] -= times
                space -= times * length
            at = min(at, bisect_right(have, space)) - 1
        repeats = 1 + min(left[length] // times for length, times in pattern.items())
        for length, times in pattern.items():
            left[length] -= times * (repeats - 1)
        have = [length for length in have if left[length]]
        yield repeats, pattern


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Pattern]]:
    """Patterns that pack ``counts[n]`` pieces of each length n, and their repeats."""
    left, plan = counts.copy(), []
    patterns = exact_patterns(counts)
    repeats = fit_repeats(counts, patterns)
    for j in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(patterns[j][patterns[j] > 0], return_counts=True)
        n = min(int(repeats[j] + 1e-9), *(left[lengths] // times).tolist())
        if repeats[j] < 1:
            break
        if n:
            left[lengths] -= n * times
            plan.append((n, dict(zip(lengths.tolist(), times.tolist()))))
    return plan + list(filled_patterns(left))


def _slots(counts: np.ndarray) -> np.ndarray:
    """Columns of a table by which pieces, numbered by length, find their place:
    first number, first sequence, pieces per sequence, offset and length."""
    following = np.cumsum(counts) - counts
    slots, sequence = [], 0
    for repeats, pattern in plan_sequences(counts):
        offset = 0
        for length, times in pattern.items():
            slots.append((following[length], sequence, times, offset, length))
            following[length] += repeats * times
            offset += times * length
        sequence += repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, order: list[str], most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes.

    ``pieces`` has its sizes, from 1 to ``most``, in column ``length``; it is
    read several times, so give a stored table.  A sequence's pieces follow
    one another without gaps.  Among pieces of one length, ``order`` decides;
    repeated rows go in any order.  Columns that have the new names are
    replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    place = free_name(pieces, "place")
    placed = numbered(pieces, [F.col("length"), *map(F.col, order)], place)
    counts = np.zeros(most + 1, np.int64)
    for length, n in placed.groupBy("length").agg(F.count(F.lit(1))).collect():  # at most one row for each length
        counts[length] = n
    slots = placed.sparkSession.sparkContext.broadcast(_slots(counts))  # bounded by the lengths there are, not by the pieces

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, each, offset, length = slots.value
        for batch in batches:
            number = batch.column(place).to_numpy()
            at = np.searchsorted(first, number, side="right") - 1
            nth = number - first[at]
            found = [pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * length[at])]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([place]).columns, *found], names=[*names, "sequence_id", "offset"])

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return placed.select(*names, place).mapInArrow(run, T.StructType([*pieces.schema.fields, *added]))


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and all ``ids`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def documents_packing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids.

    The vocabulary is looked up in the folder that TOKENIZER_DIR names, unless
    ``folder`` is given.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, folder or os.environ["TOKENIZER_DIR"]).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = pack(stored(pieces, "token-pieces"), ["doc_id", "piece"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
