"""Document fingerprints by winnowing.

Every run of ``GRAM`` consecutive words is hashed. Of each ``WINDOW``
consecutive hashes the smallest is kept, the rightmost if several are equal,
with the position of its first word. Two texts that share a run of
``GRAM + WINDOW - 1`` words therefore share a fingerprint, wherever the run
lies in either of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 6
# Words end at ASCII white space. Longer ones, and texts written without
# spaces, are cut into pieces of this many characters.
PIECE = 16
# A hash and its position share a 64-bit number: the hash in the upper half, the
# position, counted down from here, in the lower 31 bits. So the smallest number
# holds the smallest hash, and of equal ones the rightmost.
_LAST = (1 << 31) - 1


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _smallest(hashes: Column) -> Column:
    """The smallest number of each full window, or of all if there is none.

    The minimum of a window is that of two overlapping halves, so windows
    double in length with each pass.
    """
    length = 1
    while length < WINDOW:
        step = min(length, WINDOW - length)
        hashes = _bind(hashes, lambda h, step=step: F.transform(h, _with_later(h, step)))
        length += step
    return _bind(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(1))))


def _with_later(hashes: Column, step: int) -> Callable[[Column, Column], Column]:
    return lambda x, i: F.least(x, F.get(hashes, i + step))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text: numbers that hold a hash and its position, by position.

    ``hashes`` and ``positions`` tell them apart. A text of fewer than ``GRAM``
    words is hashed as one run; one without words, or null, has no
    fingerprints. Case counts, white space doesn't.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"), F.lit(0))

    def runs(w: Column) -> Column:
        run = lambda x, i: F.hash(x, *(F.get(w, i + k) for k in range(1, GRAM))).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
        placed = F.transform(w, lambda x, i: F.shiftleft(run(x, i), 31).bitwiseOR(F.lit(_LAST) - i))
        return F.slice(placed, 1, F.greatest(F.size(w) - GRAM + 1, F.lit(1)))

    return F.array_distinct(_smallest(_bind(words, runs)))


def hashes(prints: str) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 31)))


def positions(prints: str) -> Column:
    """For each hash of a fingerprint, the number of words before its run."""
    return F.transform(prints, lambda p: (F.lit(_LAST) - p.bitwiseAND(F.lit(_LAST))).cast("int"))


def fingerprint_text(prints: str) -> Column:
    """A fingerprint as text: its numbers in hexadecimal."""
    return F.array_join(F.transform(prints, lambda p: F.hex(p)), " ")


def likeness(a: str, b: str) -> Column:
    """How much two fingerprints share, from 0 to 1: twice the number of common
    hashes over the sum of both numbers. Two without hashes are alike."""
    return _bind(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), lambda h: F.when(
        F.size(h["a"]) + F.size(h["b"]) == 0, F.lit(1.0)).otherwise(
        2 * F.size(F.array_intersect(h["a"], h["b"])) / F.greatest(F.size(h["a"]) + F.size(h["b"]), F.lit(1))))
