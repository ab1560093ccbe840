"""Byte-level BPE: encode texts to token ids and decode them.

Each task replays the merges over its own part of the corpus, not text by
text: it takes the distinct words of a slice of rows, indexes the positions of
every adjacent token pair in them, and applies the merges in rank order.  A
merge touches only the positions that hold its pair and their neighbours,
whose new pairs go back into the index.  Encoded words are remembered for the
next slices, within a fixed bound.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.llm.slices import map_texts, slices, with_column
from offerlake.sources.feeds import read_table

#: The pattern that cuts a text into the words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode defines it, as the pattern means it.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Cuts at white space only, so that a piece's words don't depend on its neighbours.
_PIECES = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

#: Bytes of text encoded at once, unless one text is longer.
ENCODED_BYTES = 2_000_000
#: Pieces remembered by a task; beyond it the memory starts anew.
REMEMBERED = 300_000
#: Token ids decoded at once, unless one text has more; each takes some 100 bytes meanwhile.
DECODED_IDS = 500_000

NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of a vocabulary: which token two adjacent tokens make."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.width = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        halves = [(ranks[t[:i]] * self.width + ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs, self.results = np.array(sorted(halves), np.int64).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or NO_PAIR; tokens below 0 never merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.results[at], NO_PAIR)

    def alone(self, word: bytes) -> list[int]:
        """Ids of one word, merging its lowest pair again and again."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NO_PAIR), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_PAIR:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and their number per word.

        The words stand one after another with a gap between them.  ``places``
        is the inverted index: for each rank, the positions whose pair merges
        at it.
        """
        lengths = np.array([len(w) for w in words])
        of_word = np.repeat(np.arange(len(words)), lengths + 1)
        token = np.full(len(of_word), -1)
        filled = np.arange(lengths.sum()) + np.repeat(np.arange(len(words)), lengths)
        token[filled] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        after[-1] = len(token) - 1
        pair = self.rank(token, token[after])
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            at, ranks = at[: (n := np.searchsorted(ranks, NO_PAIR))], ranks[:n]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], n]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(at[a:b])

        index(np.arange(len(token)), pair)
        early: list[np.ndarray] = []
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[(pair[at] == rank) & (np.diff(at, prepend=-1) != 0)]  # the rest lost a token to a neighbour's merge
            chained = np.concatenate([[False], at[1:] == after[at[:-1]]])[: len(at)]
            if chained.any():  # of overlapping pairs, every second one merges, from the left
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            right = after[at]
            beyond = after[right]
            token[at], token[right], pair[right] = rank, -2, NO_PAIR
            after[at], before[beyond] = beyond, at
            touched = np.concatenate([at, before[at]])
            pair[touched] = ranks = self.rank(token[touched], token[after[touched]])
            early.append(touched[ranks < rank])
            index(touched, ranks)
        left = np.flatnonzero(token >= 0)
        ids, counts = token[left], np.bincount(of_word[left], minlength=len(words))
        # Where a merge made a pair of a lower rank, that pair came too late: do these few words alone.
        again = np.unique(of_word[np.concatenate(early)]) if early else []
        if len(again):
            each = np.split(ids, np.cumsum(counts)[:-1])
            for i in again:
                each[i] = np.array(self.alone(words[i]))
            ids, counts = np.concatenate(each), np.array([len(x) for x in each])
        return ids, counts


class Encoder:
    """Encodes slices of texts, remembering the pieces that it has met."""

    def __init__(self, merges: Merges, pattern: str = PATTERN, remembered: int = REMEMBERED) -> None:
        self.merges, self.pattern, self.remembered = merges, pattern, remembered
        space = pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]")
        self.words, self.pieces = regex.compile(space), re.compile(_PIECES)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces: their distinct words are merged together."""
        split = [self.words.findall(p) for p in pieces]
        number = {w: i for i, w in enumerate(dict.fromkeys(w for s in split for w in s))}
        ids, counts = self.merges.replay([w.encode() for w in number])
        of = np.array([number[w] for s in split for w in s])
        flat, bounds = gathered(ids, (np.cumsum(counts) - counts)[of], counts[of])
        ends = bounds[np.cumsum([len(s) for s in split])]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids start."""
        if len(self.known) > self.remembered:
            self.forget()
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            pieces += self.pieces.findall(text)
            ends.append(len(pieces))
        if new := [p for p in dict.fromkeys(pieces) if p not in self.known]:
            self.learn(new)
        of = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        flat, at = gathered(self.ids, self.starts[of], self.starts[of + 1] - self.starts[of])
        return flat, at[ends]


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin at ``starts``, one after another, and
    the bounds between them."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds


_encoders: dict[int, Encoder] = {}


def _encoder(merges: Merges, pattern: str) -> Encoder:
    """This worker's encoder, which keeps its memory from task to task."""
    own = _encoders.get(id(merges))
    if own is None or own.pattern != pattern:
        _encoders.clear()
        own = _encoders[id(merges)] = Encoder(merges, pattern)
    return own


def encode(docs: DataFrame, merges: Merges, text: str = "text", into: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Add ``into``: the token ids of each text, without special tokens.

    Null and empty texts have no ids.  Repeated rows stay.  A column that
    already has the name ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def prepare() -> Callable[[list[str]], pa.Array]:
        encoder = _encoder(shared.value, pattern)

        def ids_of(texts: list[str]) -> pa.Array:
            ids, at = encoder.encode(texts)
            return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))

        return ids_of

    return map_texts(docs, text, into, T.ArrayType(T.IntegerType()), prepare, ENCODED_BYTES)


def decode(rows: DataFrame, merges: Merges, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the bytes that each row's token ids stand for.

    Null and empty id lists give no bytes.  A column that already has the
    name ``into`` is replaced.
    """
    kept = rows.drop(into)
    shared = rows.sparkSession.sparkContext.broadcast(merges.ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(shared.value, key=shared.value.get)
        place = np.full(shared.value[tokens[-1]] + 1, -1)
        place[[shared.value[t] for t in tokens]] = np.arange(len(tokens))
        text = np.frombuffer(b"".join(tokens), np.uint8)
        lengths = np.array([len(t) for t in tokens])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            lists = batch.column(batch.schema.names.index(ids)).fill_null([])
            for a, b in slices(pa.compute.list_value_length(lists).to_pylist(), DECODED_IDS):
                own = lists.slice(a, b - a)
                of = place[own.flatten().to_numpy(zero_copy_only=False)]
                data, at = gathered(text, starts[of], lengths[of])
                rows_at = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(own).to_numpy(zero_copy_only=False))])
                offsets = pa.py_buffer(at[rows_at].astype(np.int32))
                column = pa.Array.from_buffers(pa.binary(), b - a, [None, offsets, pa.py_buffer(data)])
                yield with_column(batch.slice(a, b - a), into, column)

    schema = T.StructType([*kept.schema.fields, T.StructField(into, T.BinaryType())])
    return kept.mapInArrow(run, schema)


def joined_ids(ids: str = "ids") -> Column:
    """The ids as decimal numbers with one space between them."""
    return F.array_join(F.col(ids).cast("array<string>"), " ")


def default_ranks() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents_token_ids(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text
    decoded from them."""
    merges = Merges(read_ranks(ranks_file or default_ranks()))
    encoded = encode(read_table(spark, base, "documents").select("doc_id", "text"), merges).drop("text")
    return decode(encoded, merges).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined_ids(), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
