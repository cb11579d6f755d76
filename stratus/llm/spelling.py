"""Spelling variants: words one edit apart, grouped under their frequent form.

The vocabulary is a finite-state acceptor, minimised by sharing the states of
equal endings. Composed with a transducer that makes one edit, and with the
acceptor again, it accepts exactly the pairs of words that differ by one
inserted, deleted or replaced character; shared states are composed once.

One edit leaves the first or the last half of a word as it was. So the
composition is cut by the state that a half leads to: words meet under their
first half, read forwards, and under their last half, read backwards. Each
such initial state is small and tasks take them in shards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import texts, write_and_reread

# Runs of ASCII letters and of the letters U+00C0 to U+00FF.
WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 7, 2
# A variant's form occurs at least this many times as often.
FORM_RATIO = 10
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
# Entries of the vocabulary, four a word, that one task composes.
SHARD_ENTRIES = 100_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text`` of all rows.

    Only A-Z are lower-cased. Words below ``min_length`` characters or
    ``min_count`` occurrences are left out. Null texts hold no words; rows that
    repeat count again.
    """
    find = re.compile(WORD.replace("+", f"{{{min_length},}}")).findall

    def per_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in texts(batch):
                # Bytes change the case of A-Z alone.
                counts.update(find(text.encode("utf-8", "replace").lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return (docs.select("text").mapInArrow(per_part, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Acceptor:
    """States of minimal acceptors that share equal endings.

    A state is a number; ``arcs`` holds its transitions by character. Words of
    one acceptor have equal lengths, so state 0, the end, has no transitions.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str], at: int = 0) -> int:
        """The initial state for sorted, distinct ``words`` of one length, read from character ``at``."""
        first, last = words[0], words[-1]
        end = at
        while end < len(first) and first[end] == last[end]:
            end += 1
        state = 0
        if end < len(first):
            state = self._state(tuple((c, self.add(list(some), end + 1)) for c, some in groupby(words, lambda w: w[end])))
        for c in reversed(first[at:end]):
            state = self._state(((c, state),))
        return state

    def _state(self, arcs: tuple) -> int:
        state = self._known.get(arcs)
        if state is None:
            state = self._known[arcs] = len(self.arcs)
            self.arcs.append(dict(arcs))
        return state

    def common(self, p: int, q: int) -> list[str]:
        """The endings that both states accept; their lengths are equal."""
        key = (p, q) if p < q else (q, p)
        found = self._common.get(key)
        if found is None:
            passed = []
            while p and len(both := self.arcs[p].keys() & self.arcs[q].keys()) == 1:
                passed += both
                p, q = self.arcs[p][passed[-1]], self.arcs[q][passed[-1]]
            start = "".join(passed)
            found = self._common[key] = [start] if p == 0 else [
                start + c + rest for c in both for rest in self.common(self.arcs[p][c], self.arcs[q][c])]
        return found

    def replaced(self, p: int) -> Iterator[tuple[str, str]]:
        """Pairs of endings of ``p`` that differ in one character."""
        branches = [("", p)]
        while branches:
            start, p = branches.pop()
            passed = []
            while p:
                arcs = list(self.arcs[p].items())
                if len(arcs) > 1:
                    start, passed = start + "".join(passed), []
                    for i, (c, to) in enumerate(arcs):
                        for d, other in arcs[:i]:
                            for rest in self.common(to, other):
                                yield start + c + rest, start + d + rest
                    branches += [(start + c, to) for c, to in arcs[1:]]
                c, p = arcs[0]
                passed.append(c)

    def inserted(self, p: int, q: int) -> Iterator[tuple[str, str]]:
        """Endings of ``p`` with the endings of ``q`` that lack one of their characters.

        Of a run of equal characters, the last one counts as inserted.
        """
        branches = [("", p, q)]
        while branches:
            start, p, q = branches.pop()
            passed = []
            while q:
                longer, shorter = self.arcs[p], self.arcs[q]
                for c, to in longer.items():
                    for d in self.arcs[to].keys() & shorter.keys() - {c}:
                        for rest in self.common(self.arcs[to][d], shorter[d]):
                            same = "".join(passed)
                            yield start + same + c + d + rest, start + same + d + rest
                both = list(longer.keys() & shorter.keys())
                if not both:
                    break
                if len(both) > 1:
                    start, passed = start + "".join(passed), []
                    branches += [(start + c, longer[c], shorter[c]) for c in both[1:]]
                passed.append(both[0])
                p, q = longer[both[0]], shorter[both[0]]
            else:
                same = "".join(passed)
                for c in self.arcs[p]:
                    yield start + same + c, start + same


def near_pairs(words: Iterable[tuple[str, bool, bool]]) -> Iterator[tuple[str, str]]:
    """Pairs of words one edit apart, from entries ``(word, backward, longer)``.

    An entry puts a word under its first half, or read ``backward`` under its
    last, as one of the words of that length or as one that is ``longer`` by a
    character. With all four entries of each word, every pair comes once.
    """
    starts: dict[tuple, tuple[list[str], list[str]]] = {}
    for word, backward, longer in words:
        length = len(word) - longer
        first = length // 2
        half = length - first if backward else first
        read = word[::-1] if backward else word
        starts.setdefault((backward, length, read[:half]), ([], []))[longer].append(read[half:])
    acceptor = Acceptor()
    for (backward, length, half), (same, longer) in starts.items():
        if not same or len(same) + len(longer) == 1:
            continue
        p = acceptor.add(sorted(same))
        found = [*acceptor.replaced(p)] if len(same) > 1 else []
        if longer:
            found += acceptor.inserted(acceptor.add(sorted(longer)), p)
        for x, y in found:
            if not backward:
                yield half + x, half + y
            else:
                x, y = (half + x)[::-1], (half + y)[::-1]
                if len(x) == len(y) or x[:length // 2] != y[:length // 2]:  # else found forwards
                    yield x, y


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per ``word`` with words one edit apart: their number ``n_near``, and the
    most frequent of them, ``near`` with its ``near_n`` (ties: the first in
    code-point order). ``vocabulary`` holds distinct words of two characters
    or more, with their counts ``n``."""
    shards = vocabulary.count() * 4 // SHARD_ENTRIES + 1

    length = F.char_length("word") - F.col("longer").cast("int")
    first = F.floor(length / 2).cast("int")
    half = F.when(F.col("backward"), F.col("word").substr(F.char_length("word") - (length - first) + 1, length - first)) \
        .otherwise(F.col("word").substr(F.lit(1), first))
    flag = lambda name: F.explode(F.array(F.lit(False), F.lit(True))).alias(name)
    entries = (vocabulary.select("word", "n", flag("backward")).select("*", flag("longer"))
               .withColumn("shard", F.pmod(F.xxhash64("backward", length, half), F.lit(shards))))

    def per_shard(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("word", "backward", "longer")]
        counts = dict(zip(columns[0], table.column("n").to_pylist()))
        n_near: Counter[str] = Counter()
        best: dict[str, tuple[int, str]] = {}
        for pair in near_pairs(zip(*columns)):
            for word, near in (pair, pair[::-1]):
                n_near[word] += 1
                rank = (-counts[near], near)
                if word not in best or rank < best[word]:
                    best[word] = rank
        return pa.table({"word": pa.array(n_near, pa.string()), "n_near": pa.array(n_near.values(), pa.int64()),
                         "less_n": pa.array([best[w][0] for w in n_near], pa.int64()),
                         "near": pa.array([best[w][1] for w in n_near], pa.string())})

    found = entries.groupBy("shard").applyInArrow(per_shard, "word string, n_near long, less_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less_n", "near")).alias("best")) \
        .select("word", "n_near", "best.near", (-F.col("best.less_n")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that is reached from each ``word``
    through ``form``. Forms are more frequent than their variants, so chains
    end; each step halves them."""
    reached = write_and_reread(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if onward.join(reached, "root", "left_semi").isEmpty():
            return reached
        reached = write_and_reread(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts in ``docs`` with their likely correct spelling.

    One row a word that has at least ``MIN_LENGTH`` characters and
    ``MIN_COUNT`` occurrences ``n``: the number ``n_near`` of words one edit
    apart; its ``form``, the most frequent of these if that occurs
    ``FORM_RATIO`` times as often, with its count ``form_n``, else null; and
    its ``root``, the last form when forms are followed, or the word itself.
    A table without words gives no rows. Only ``text`` is read.
    """
    vocabulary = write_and_reread(count_words(docs), "vocabulary")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    words = write_and_reread(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = follow_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
