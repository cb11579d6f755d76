"""The trie of conversation beginnings against brute force. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from stratus.llm import prefix_trie
from stratus.llm.prefix_trie import SlotTable, number_turns, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    sums = {}
    for p in sorted(members, key=len, reverse=True):
        below = [sums[q] for q in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        sums[p] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *sums[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def nodes(turns, conversations):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_nodes(turns, conversations).collect())


@pytest.mark.parametrize("band, shard", [(1_024, 500_000), (3, 40)])
def test_nodes_equal_brute_force(spark, monkeypatch, band, shard):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = random.Random(2)
    rows = [(c, rng.choice([None, 1, 2, 3, 3, 4]), rng.choice(["user", "assistant", None]), rng.choice(["yes", "no é", None, ""]), "x")
            for c in range(-5, 60) for _ in range(rng.randrange(1, 6))]
    rows += [(100 + i % 7, t, "user", "same", "x") for i in range(7) for t in range(25 - 3 * (i % 3))]
    rows += [(None, 1, "user", "of no conversation", "x")]
    conversations = defaultdict(list)
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            conversations[c].append((role or "", text or ""))
    conversations |= {900: [], -7: []}
    turns = number_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes(turns, ids) == expected(conversations)


def test_conversations_without_turns(spark):
    turns = number_turns(spark.createDataFrame([], SCHEMA))
    assert nodes(turns, spark.createDataFrame([], "conv_id long")) == []
    assert nodes(turns, spark.createDataFrame([(4,), (2,)], "conv_id long")) == expected({4: [], 2: []})


def test_slots_are_a_minimal_perfect_hash():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, (5_000, 2)).astype(np.uint64)
    table = SlotTable(digests[:4_000])
    assert sorted(table.find(digests[:4_000])) == list(range(4_000))
    assert (table.find(digests[4_000:]) == -1).all()
