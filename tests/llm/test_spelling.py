"""Spelling variants against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from stratus.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[i + 1:] == (b[i + 1:] if len(a) == len(b) else b[i:])


def expected(rows):
    n = Counter(w for t in rows for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] for w, x in near.items() if x and n[x[0]] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def spell(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "a", "é", word[at] * 2]) + word[at + rng.randrange(2):]


@pytest.mark.parametrize("shard", [100_000, 50])
def test_variants_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_ENTRIES", shard)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", shard)
    rng = random.Random(5)
    words = ["aaaaaaa", "abababab", "lanterns", "riverbank", "Éclairage", "ÉCLAIRAGE", "mountains"]
    long_run = "".join(rng.choice("ab") for _ in range(5_000))
    texts = [None, "", " 12 ", f"{long_run} {long_run}", f"{long_run[1:]} {long_run[1:]} {long_run[:-7]}b{long_run[-6:]}" * 2]
    for w in words:
        texts.append(f"{w}, " * 210)
        seen = [spell(rng, w) for _ in range(40)]
        texts += [f"{v} 1 {v.upper()} {v}-" for v in seen] + [f"{spell(rng, seen[0])} " * 2, f"{seen[1]};" * 20]
    texts += ["gardening " * 300, "gardenin " * 20, "gardeni " * 2]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, word string")
    got = {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == expected(texts)
    assert got["gardeni"][:2] == ("gardenin", "gardening")


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
