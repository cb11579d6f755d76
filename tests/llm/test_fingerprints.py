"""Winnowing against a plain version. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from stratus.llm.fingerprints import GRAM, WINDOW, fingerprint, fingerprint_text, hashes, likeness, positions

WORDS = "river stone cloud market winter garden letter silver bridge".split()


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    base = [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(3_000)]
    texts = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (1, 2, 3, 5, 8, 9, 60, 400)]
    texts += [" ".join(base), " ".join(base[1_000:1_000 + GRAM + WINDOW - 1]), "same " * 50, "x" * 500, None, "", " \n", texts[6]]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, hash string")
    prints = df.withColumn("prints", fingerprint("text"))
    return texts, prints.select("id", "hash", "prints", hashes("prints").alias("hashes"), positions("prints").alias("positions"),
                                fingerprint_text("prints").alias("shown")).cache()


def test_each_window_keeps_its_smallest_hash(spark, rows):
    texts, prints = rows
    for r in prints.collect():
        words = (texts[r["id"]] or "").split()
        words = [w[i:i + 16] for w in words for i in range(0, len(w), 16)]
        if not words:
            assert r["prints"] == [] and r["shown"] == ""
            continue
        grams = [tuple(words[i:i + GRAM]) for i in range(max(len(words) - GRAM + 1, 1))]
        distinct = sorted(set(grams))
        padded = spark.createDataFrame([(*g, *[None] * (GRAM - len(g))) for g in distinct], ", ".join(f"w{k} string" for k in range(GRAM)))
        value = {g: h[0] % 2 ** 32 for g, h in zip(distinct, padded.coalesce(1).select(F.hash("*")).collect())}
        kept = {min(range(i, min(i + WINDOW, len(grams))), key=lambda k: (value[grams[k]], -k))
                for i in range(max(len(grams) - WINDOW + 1, 1))}
        assert r["positions"] == sorted(kept)
        assert set(r["hashes"]) == {value[grams[k]] for k in kept}


def test_shared_runs_are_found(rows):
    texts, prints = rows
    by_id = {r["id"]: r for r in prints.collect()}
    assert set(by_id[9]["hashes"]) <= set(by_id[8]["hashes"])
    assert by_id[6]["shown"] == by_id[15]["shown"]


def test_likeness(rows):
    _, prints = rows
    pair = lambda i, j: prints.where(F.col("id") == i).select(F.col("prints").alias("a")).crossJoin(
        prints.where(F.col("id") == j).select(F.col("prints").alias("b"))).select(likeness("a", "b")).first()[0]
    assert pair(6, 15) == 1 and pair(12, 13) == 1 and pair(6, 12) == 0
    assert 0 < pair(8, 9) < 0.1
