"""The trie of conversation beginnings: what conversations share, and what
computing shared beginnings once would save.

1. Each turn is hashed with its position. The xor of the hashes so far names a
   beginning, so equal beginnings have equal digests, wherever they are computed.
2. Nodes are counted by digest. A node belongs to its smallest conversation,
   which also holds all nodes above it.
3. Conversations are dealt to shards. A shard numbers its distinct digests by a
   minimal perfect hash, scatters what its nodes weigh into flat arrays, and adds
   each depth to the one above through an array of parent slots. The sums of
   all shards make the sums of the subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import write_and_reread
from stratus.operators.runs import ranked

# Conversations are cut into bands of this many turns, so a very long one is no task of its own.
BAND = 1_024
# Turns that one shard holds in memory.
SHARD_TURNS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1, 2, ...), ``role`` and ``text`` of all turns.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own. A null role or text counts as empty. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return ranked(rows, ["conv_id"], ["turn"], ["role", "text"], "depth").select("conv_id", "depth", "role", "text")


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: slots 0 to n - 1.

    Digests that are alone in a cell of the first level get its slot, the
    others go on to the next level. The digest kept at each slot is compared in
    every search, so a foreign one is never taken for a known one.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[np.ndarray] = []
        slots, rest = np.empty(len(digests), np.int64), np.arange(len(digests))
        taken = 0
        while len(rest):
            cells = self._cells(digests[rest], len(self._levels), 2 * len(rest))
            alone = np.bincount(cells, minlength=2 * len(rest)) == 1
            level = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self._levels.append(level)
            found = level[cells]
            slots[rest[found >= 0]] = found[found >= 0]
            taken += int(alone.sum())
            rest = rest[found < 0]
        self.digests = np.empty_like(digests)
        self.digests[slots] = digests

    @staticmethod
    def _cells(digests: np.ndarray, level: int, n: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level)) * _MIX ^ digests[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(n)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for unknown ones."""
        slots, rest = np.full(len(digests), -1), np.arange(len(digests))
        for i, level in enumerate(self._levels):
            found = level[self._cells(digests[rest], i, len(level))]
            slots[rest] = found
            rest = rest[found < 0]
        known = slots >= 0
        known[known] = (self.digests[slots[known]] == digests[known]).all(1)
        return np.where(known, slots, -1)


def _pairs(table: pa.Table, a: str, b: str) -> np.ndarray:
    return np.stack([table.column(c).to_numpy().view(np.uint64) for c in (a, b)], 1)


def _distinct(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct digests and the first row of each."""
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    ordered = digests[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    return ordered[new], order[new]


def subtree_sums(table: pa.Table) -> pa.Table:
    """Sums of ``saved`` and ``leaves`` over the subtrees of one shard's nodes.

    Rows hold a node's digest ``a, b``, its parent's ``up_a, up_b``, its
    ``depth`` and what it adds. The node above the shallowest ones is included
    if it is the root, whose digest is zero.
    """
    digests, first = _distinct(_pairs(table, "a", "b"))
    depth = table.column("depth").to_numpy()
    top = depth.min() == 1
    nodes = np.concatenate([digests, np.zeros((int(top), 2), np.uint64)])
    slots = SlotTable(nodes)
    up = np.full(len(nodes), -1)
    at = slots.find(digests)
    up[at] = slots.find(_pairs(table, "up_a", "up_b")[first])
    depths = np.zeros(len(nodes), np.int64)
    depths[at] = depth[first]
    rows = slots.find(_pairs(table, "a", "b"))
    sums = {}
    by_depth = np.argsort(-depths, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1)
    for name in ("saved", "leaves"):
        sums[name] = np.zeros(len(nodes), np.int64)
        np.add.at(sums[name], rows, table.column(name).to_numpy())
        for level in levels:
            inside = level[up[level] >= 0]
            np.add.at(sums[name], up[inside], sums[name][inside])
    return pa.table({"a": slots.digests[:, 0].view(np.int64), "b": slots.digests[:, 1].view(np.int64), **sums})


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids listed for each node, whose rows follow each other."""
    node, digest, done = None, None, []

    def flush():
        columns = list(zip(*done)) or [(), (), ()]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
        yield flush()
    if node:
        done.append((*node, digest.hexdigest()))
        yield flush()


def _ends(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node at which conversations end, the hash of their ids.

    Ids are joined in blocks by many tasks, so the one that hashes the
    conversations of a frequent node only passes over the joined text.
    """
    whole = turns.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    at = conversations.join(whole, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("a", "b")))
    blocks = at.groupBy("a", "b", F.shiftright("conv_id", 10).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids") \
        .mapInArrow(_hash_ends, "a long, b long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` holds ``conv_id``, ``depth`` (1, 2, ... without gaps), ``role``
    and ``text``; ``conversations`` holds the distinct ``conv_id`` of all, also
    of those without turns. Columns of a node: ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (sums over its
    subtree: nodes without children, and the bytes of last turns that later
    conversations repeat), and ``ends_sha256`` (of the ids of the conversations
    that end there, in order, joined by commas). Without conversations there
    are no nodes.
    """
    band = F.floor((F.col("depth") - 1) / BAND)
    turns = turns.select("conv_id", "depth", band.alias("band"), F.octet_length("text").cast("long").alias("bytes"),
                         F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64(F.lit(1), "depth", "role", "text").alias("own_b"))
    turns = write_and_reread(turns, "turns")
    conversations = write_and_reread(conversations.select("conv_id"), "conversations")

    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = turns.groupBy("conv_id", "band").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")).select(
        "conv_id", "band", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0).cast("long")).alias(f"before_{c}") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth")
    digest = {c: F.bit_xor(f"own_{c}").over(so_far).bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    rows = turns.join(bands, ["conv_id", "band"]).withColumns(digest).select(
        "conv_id", "band", "depth", "bytes", "a", "b", *(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"))
    rows = write_and_reread(rows, "beginnings")

    counted = [F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")]
    nodes = rows.groupBy("a", "b").agg(*counted, *(F.first(c).alias(c) for c in ("depth", "bytes", "up_a", "up_b")))
    root = conversations.agg(*counted).where("n_convs > 0").selectExpr(
        "0L a", "0L b", "n_convs", "conv_id", "0 depth", "0L bytes", "null up_a", "null up_b")
    nodes = write_and_reread(nodes.unionByName(root), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = write_and_reread(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaves"))
    rows = write_and_reread(rows.drop("bytes").join(own, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves"]), "weights")
    # What a conversation owns in later bands lies below its last node in this one.
    later = Window.partitionBy("conv_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    below = rows.groupBy("conv_id", "band").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")).select(
        "conv_id", ((F.col("band") + 1) * BAND).alias("depth"),
        F.sum("saved").over(later).alias("saved_below"), F.sum("leaves").over(later).alias("leaves_below")).where("saved_below is not null")
    shards = rows.count() // SHARD_TURNS + 1
    weighed = rows.join(below, ["conv_id", "depth"], "left").select(
        "a", "b", "up_a", "up_b", "depth", "band", F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"),
        *((F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("saved", "leaves")))
    sums = weighed.groupBy("band", "shard").applyInArrow(subtree_sums, "a long, b long, saved long, leaves long") \
        .groupBy("a", "b").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["up_a", "up_b"], "left").join(sums, ["a", "b"], "left") \
        .join(_ends(turns.select("conv_id", F.col("own_a").alias("a"), F.col("own_b").alias("b")), conversations), ["a", "b"], "left")
    # Without any turns, the root itself is the only leaf.
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
                        F.coalesce("saved_tokens", F.lit(0).cast("long")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
