"""Distributed positions in an order."""

import random

from pyspark.sql import functions as F

from stratus.operators.runs import ranked


def test_ranks_equal_a_plain_sort(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", None]), rng.choice([None, *range(400)]), i) for i in range(2_000)]
    df = spark.createDataFrame(rows, "country string, mean int, rank int").repartition(7)
    got = {r["rank"]: r["place"] for r in ranked(df, ["country"], [F.desc("mean")], ["rank"], "place").collect()}
    expected = {}
    for country in ("a", None):
        mine = sorted((r for r in rows if r[0] == country), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        expected |= {r[2]: i for i, r in enumerate(mine, 1)}
    assert got == expected
    assert ranked(df.limit(0), ["country"], ["mean"]).count() == 0
