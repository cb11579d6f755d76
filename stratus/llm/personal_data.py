"""Personal data in documents: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed cases. A character tagger finds further
spellings, such as phone numbers without a country code or addresses with
spaces around the @. It is trained on windows of corpus text in which made-up
identifiers of known extent were planted. Overlapping windows cover a text, and
their findings are reconciled over the whole document.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.char_tagger import Tagger, char_classes
from stratus.llm.tables import bounded_sample, read_corpus_table, slices, texts

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 24
# How far each position of a window is from its nearer edge.
DEPTH = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.int8)
# Bound of the texts that training windows are cut from.
MAX_TRAINING_TEXTS = 1_000
# Characters of each training text, cut anywhere in it.
EXCERPT = 2_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits: it would have begun at its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def is_valid(kind: int, text: str) -> bool:
    """Whether the digits of a candidate fit its kind."""
    digits = _digits(text)
    if KINDS[kind] == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3
                                       and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return KINDS[kind] == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost first within each kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        if kind < 3 or "+" in text:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found)


def _made_up(rng: random.Random) -> tuple[str, int | None]:
    """A made-up identifier and its kind, or a look-alike of no kind."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8)))
    pick = rng.randrange(11)
    if pick < 3:
        at = rng.choice(["@", "@", " @ "])
        return f"{name()}{rng.choice(['.', '_', ''])}{rng.choice([name(), number(2)])}{at}{name()}.{rng.choice(['com', 'org', 'example.net'])}", 0
    if pick == 3:
        return ".".join(str(rng.randrange(256)) for _ in range(4)), 1
    if pick == 4:
        digits = number(15)
        digits += next(c for c in "0123456789" if passes_luhn(digits + c))
        return rng.choice(["", " ", "-"]).join(digits[i:i + 4] for i in range(0, 16, 4)), 2
    if pick < 8:
        lead = rng.choice([f"+{number(1)} ", f"+{number(2)} ", "", ""])
        return lead + rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}"]), 3
    return rng.choice([f"{name()} = \"{rng.getrandbits(128):x}\"", f"{number(4)}-{number(2)}-{number(2)}", f"{number(1)}.{number(1)}",
                       f"@{name()}", f"{number(rng.randint(1, 8))}", f"version {number(1)}.{number(2)}.{number(1)}"]), None


def training_windows(background: list[str], n: int = 3_000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of background text with planted identifiers, and their tags."""
    rng = random.Random(seed)
    chars, tags = np.empty((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    background = [t for t in background if len(t) > 1] or ["a text without anything in it. "]
    for row in range(n):
        text = rng.choice(background)
        cut = rng.randrange(len(text))
        text = (text[cut:cut + 2 * WINDOW] + " " + " the text goes on " * 8)[:2 * WINDOW]
        text = _TRIGGER.sub("a", text)
        planted, kind = _made_up(rng)
        start = rng.randint(-8, WINDOW - 8)
        before = text[:max(start, 0)]
        whole = (before[:-1] + rng.choice(" \n ") if before else "") + planted[max(-start, 0):] + rng.choice([" ", " ", ". ", "\n", "!! "]) + text[WINDOW:]
        chars[row] = char_classes(whole[:WINDOW])
        if kind is not None:
            first, last = max(start, 0), min(start + len(planted), WINDOW)
            tags[row, first:last] = 2 * kind + 2
            if start >= 0:
                tags[row, first] = 2 * kind + 1
    return chars, tags


def train_tagger(docs: DataFrame, rounds: int = 6, max_texts: int = MAX_TRAINING_TEXTS, excerpt: int = EXCERPT) -> Tagger:
    """A tagger for the style of ``docs``, learnt from ``excerpt`` characters of
    each of at most ``max_texts`` texts."""
    chosen = bounded_sample(docs.select("doc_id").where("doc_id is not null"), "doc_id", max_texts)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - excerpt + 1, F.lit(1))).cast("int") + 1
    cut = docs.select("doc_id", F.col("text").substr(start, F.lit(excerpt)).alias("text")).join(F.broadcast(chosen), "doc_id")
    background = [r["text"] or "" for r in cut.orderBy("doc_id", "text").limit(max_texts).collect()]
    tagger = Tagger(tags=2 * len(KINDS) + 1)
    tagger.train(*training_windows(background), rounds=rounds)
    return tagger


def windows_over(first: int, end: int, length: int) -> set[int]:
    """Starts of the windows of a text that hold a position from ``first`` to before ``end``."""
    last = max(length - WINDOW, 0)
    numbers = range(max(0, -(-(first - WINDOW + 1) // STRIDE)), (min(end, length) - 1) // STRIDE + 1)
    return {min(n * STRIDE, last) for n in numbers}


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @.

    No kind of personal data is without both, so every span shows in one of
    these.
    """
    found = set()
    for at in _TRIGGER.finditer(text):
        found |= windows_over(at.start(), at.end(), len(text))
    return sorted(found)


def read_spans(tags: np.ndarray) -> list[Span]:
    """Each begin tag with the inside tags of its kind that follow."""
    found = []
    for a in np.flatnonzero(tags % 2 == 1).tolist():
        b = a + 1
        while b < len(tags) and tags[b] == tags[a] + 1:
            b += 1
        found.append((a, int(tags[a] // 2), b))
    return found


def tagged_spans(rows: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each whole text.

    The tags of overlapping windows make one sequence a text, each position
    taken from the window where it lies deepest. Where tags reach a part of
    the text without windows so far, the windows there follow, so a span may
    be longer than a window.
    """
    tags, depth = {}, {}
    where = [(row, start) for row, text in enumerate(rows) for start in window_starts(text)]
    done = set()
    while where:
        done.update(where)
        wanted = set()
        for at in range(0, len(where), 2_048):
            part = where[at:at + 2_048]
            chars = np.zeros((len(part), WINDOW), np.int64)
            for i, (row, start) in enumerate(part):
                piece = char_classes(rows[row][start:start + WINDOW])
                chars[i, :len(piece)] = piece
            for (row, start), line in zip(part, tagger.decode(chars)):
                length = len(rows[row])
                if row not in tags:
                    tags[row], depth[row] = np.zeros(length, np.int8), np.zeros(length, np.int8)
                own, deepest = tags[row][start:start + WINDOW], depth[row][start:start + WINDOW]
                deeper = DEPTH[:len(own)] > deepest
                own[deeper], deepest[deeper] = line[:len(own)][deeper], DEPTH[:len(own)][deeper]
                tagged = np.flatnonzero(line[:len(own)])
                if len(tagged):
                    reach = windows_over(start + int(tagged[0]) - 1, start + int(tagged[-1]) + 2, length)
                    wanted.update((row, s) for s in reach)
        where = sorted(wanted - done)
    return [read_spans(tags[row]) if row in tags else [] for row in range(len(rows))]


def reconcile(text: str, fixed: list[Span], tagged: list[Span]) -> list[Span]:
    """All pattern spans, and the tagged ones that are plausible and overlap
    none already taken; of those that overlap each other, the longer one."""
    taken = list(fixed)
    for start, kind, end in sorted(tagged, key=lambda s: (s[0] - s[2], s)):
        piece = text[start:end]
        whole = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
        fits = ("@" in piece and "." in piece.partition("@")[2]) if kind == 0 else is_valid(kind, piece)
        if whole and fits and all(end <= a or start >= b for a, _, b in taken):
            taken.append((start, kind, end))
    return sorted(taken)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Per row: ``doc_id``, ``pattern_spans`` and ``spans`` (arrays of
    ``start``, ``kind`` and ``end`` in code points, end exclusive).

    Whole texts are searched; null and empty ones hold nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    one = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = list(texts(batch))
            fixed = list(map(pattern_spans, rows))
            every = map(reconcile, rows, fixed, tagged_spans(rows, shared.value))
            as_arrow = lambda found: pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in s] for s in found], pa.list_(one))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_arrow(fixed), as_arrow(every)],
                                             ["doc_id", "pattern_spans", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: int, kind: string, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {kind}, pattern_spans {spans}, spans {spans}")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its well-formed identifiers by kind and all spans found."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("pattern_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(joined("pattern_spans").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
