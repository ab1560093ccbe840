"""Run a function over a text column in tasks, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once, unless one text is longer.
SLICE_BYTES = 4_000_000


def slices(lengths: list[int], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose lengths add up to ``most`` at most, or hold one row."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if lengths:
        yield start, len(lengths)


def with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def map_texts(docs: DataFrame, text: str, into: str, kind: T.DataType, prepare: Callable[[], Callable[[list[str]], pa.Array]], most: int = SLICE_BYTES) -> DataFrame:
    """Add column ``into`` of type ``kind``, computed from column ``text``.

    ``prepare`` is called once in each task and returns the function from a
    list of texts to their results, for ``most`` bytes at once.  Null counts as
    the empty text.  A column that already has the name ``into`` is replaced.
    """
    names = [name.lower() for name in docs.columns]
    at = names.index(text.lower())
    kept = [i for i, name in enumerate(names) if name != into.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = prepare()
        for batch in batches:
            texts, rest = batch.column(at).fill_null(""), batch.select(kept)
            for a, b in slices(pa.compute.binary_length(texts).to_pylist(), most):
                yield with_column(rest.slice(a, b - a), into, results(texts.slice(a, b - a).to_pylist()))

    return docs.mapInArrow(run, T.StructType([*(docs.schema.fields[i] for i in kept), T.StructField(into, kind)]))
