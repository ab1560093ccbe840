"""Group spelling variants: rare words with the common word they resemble.

Two words are near if one edit, an inserted, deleted or replaced letter, turns
one into the other.  Near words are found by composing automata: the smallest
acceptor of the vocabulary, a transducer that makes one edit, and the acceptor
again accept exactly the pairs of near words.

The composition is enumerated in parts.  Two near words agree in their first
half or in their last half, as the edit lies in one of them.  All words with
the same first half, read forwards, or the same last half, read backwards,
continue from one state of the acceptor.  Each such state is one group of
words and one part, whose acceptor is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.text import ascii_lower, stored, whole

#: A word is a run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shorter or rarer words have too many accidental neighbours.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a variant of a near word that is so many times as frequent.
LEAST_RATIO = 5

#: Words compared in one task's part, on average; each is in three parts.
PART_WORDS = 30_000

_PAIRS_DDL = "word string, near string, near_n long"

#: A state: whether a word may end here, and the state after each letter.
State = tuple[bool, tuple[tuple[str, int], ...]]


class Acceptor:
    """The smallest automaton that accepts a set of words.

    States are numbered so that a state's followers come before it.
    """

    def __init__(self, words: list[str]) -> None:
        self.states: list[State] = []
        self.known: dict[State, int] = {}
        self.start = self._state(sorted(words), 0)
        self.shared: dict[tuple[int, int], list[str]] = {}

    def _state(self, words: list[str], depth: int) -> int:
        """The state that accepts what follows the first ``depth`` letters of sorted words."""
        ends = bool(words) and len(words[0]) == depth
        arcs, first = [], int(ends)
        while first < len(words):
            letter, last = words[first][depth], first + 1
            while last < len(words) and words[last][depth] == letter:
                last += 1
            arcs.append((letter, self._state(words[first:last], depth + 1)))
            first = last
        state = (ends, tuple(arcs))
        if state not in self.known:
            self.known[state] = len(self.states)
            self.states.append(state)
        return self.known[state]

    def both(self, one: int, other: int) -> list[str]:
        """What is accepted from both states: how words may go on after the edit."""
        key = (one, other) if one < other else (other, one)
        if key not in self.shared:
            (ends, arcs), (other_ends, other_arcs) = self.states[one], self.states[other]
            after = dict(other_arcs)
            found = [""] if ends and other_ends else []
            for letter, follower in arcs:
                if letter in after:
                    found += [letter + rest for rest in self.both(follower, after[letter])]
            self.shared[key] = found
        return self.shared[key]

    def near_pairs(self) -> list[tuple[str, str]]:
        """All pairs of accepted words that one edit apart, each once."""
        pairs: list[list[tuple[str, str]]] = []
        for state, (_, arcs) in enumerate(self.states):
            found = [(letter + a, letter + b) for letter, follower in arcs for a, b in pairs[follower]]
            for i, (letter, follower) in enumerate(arcs):
                # Of equal letters in a row, the last one counts as the inserted one.
                found += [(letter + rest, rest) for rest in self.both(follower, state) if not rest.startswith(letter)]
                for other, other_follower in arcs[i + 1 :]:
                    found += [(letter + rest, other + rest) for rest in self.both(follower, other_follower)]
            pairs.append(found)
        return pairs[self.start]


def _near_in_group(half: int, backwards: bool, counts: dict[str, int]) -> Iterator[tuple[str, str]]:
    """Near pairs among words that share their first half, or their last half
    if ``backwards``; pairs that belong to another group are left out."""
    turn = slice(None, None, -1 if backwards else 1)
    turned = [word[turn] for word in counts]
    same = turned[0][:half]
    for a, b in Acceptor([word[half:] for word in turned]).near_pairs():
        one, other = (same + a)[turn], (same + b)[turn]
        if min(len(one), len(other)) // 2 == half and not (backwards and one[:half] == other[:half]):
            yield one, other


def _near_in_part(part: pa.Table) -> pa.Table:
    groups: dict[tuple[str, int, bool], dict[str, int]] = {}
    for key, half, backwards, word, n in zip(*(part[c].to_pylist() for c in ("key", "half", "backwards", "word", "n"))):
        groups.setdefault((key, half, backwards), {})[word] = n
    words, near, near_n = [], [], []
    for (_, half, backwards), counts in groups.items():
        if len(counts) > 1:
            for one, other in _near_in_group(half, backwards, counts):
                words += one, other
                near += other, one
                near_n += counts[other], counts[one]
    return pa.table([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each both ways round: ``word``, ``near`` and ``near_n``.

    Takes rows with distinct ``word`` and their number ``n``.
    """
    length = F.char_length("word")
    # Half of the shorter word is shared, which may be this one or a neighbour one letter shorter.
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2))).cast("array<int>")
    keyed = words.select("word", "n", F.explode(halves).alias("half")).withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    keyed = keyed.withColumn("key", F.when(F.col("backwards"), F.right("word", "half")).otherwise(F.left("word", "half")))
    parts = words.count() * 3 // PART_WORDS + 1
    part = F.pmod(F.xxhash64("key", "half", "backwards"), F.lit(parts))
    return keyed.groupBy(part.alias("part")).applyInArrow(_near_in_part, _PAIRS_DDL)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word: each ``word`` that has one, and its last as ``root``.

    Every round doubles the steps taken.  As each form is several times as
    frequent as its word, chains are short.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = found.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        found = stored(step, "spelling-roots")
        if found.where("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts with their number: ``word`` and ``n``.

    A word is a run of Latin letters, with A to Z lower-cased.  Short and rare
    ones are left out; null texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(ascii_lower(whole(text)), F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each word of the texts with the common word that it is a variant of.

    Returns ``word``; ``form``, its most frequent near word (of equal ones the
    first in code-point order), if that is at least five times as frequent,
    else null; ``root``, the last word that forms lead to, or the word itself;
    and the numbers ``n`` (of the word), ``n_near`` (its near words) and
    ``form_n`` (of the form).  Repeated rows count as often as they occur, and
    further columns play no part.
    """
    words = stored(count_words(docs, text), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    neighbours = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus") >= LEAST_RATIO * F.col("n")
    known = words.join(neighbours, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.minus")).alias("form_n"))
    known = stored(known, "spelling-forms")
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
