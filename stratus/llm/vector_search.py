"""Nearest vectors by largest inner product, with vantage-point trees.

Vectors are dealt to shards; each shard builds trees that split its vectors by
their distance to a vantage point, and a query skips a subtree that the
triangle inequality rules out. One extra component, which makes all vectors of
a tree equally long, turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.tables import read_corpus_table, slices

# A shard is held by one task; small tables still keep several tasks busy.
SHARD_ROWS = 65_536
LEAST_SHARDS = 16
LEAF_ROWS = 512
# Pairs of vectors multiplied at once when scores are made exact.
PAIRS = 65_536


@dataclass
class Node:
    """A leaf's ``rows``, or a vantage point and the two halves around it with
    the least and greatest distance of their vectors from it."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    middle: float = 0.0
    halves: tuple = ()
    reach: tuple = ()


def build_tree(points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Node:
    """A vantage-point tree over ``points[rows]``; halves are equally large,
    whatever ties there are."""
    if len(rows) <= leaf_rows:
        return Node(rows=rows)
    vantage = points[rows[0]]
    away = np.linalg.norm(points[rows] - vantage, axis=1)
    order = np.argsort(away, kind="stable")
    half = len(rows) // 2
    parts = order[:half], order[half:]
    return Node(vantage=vantage, middle=float(away[order[half]]),
                halves=tuple(build_tree(points, rows[p], leaf_rows) for p in parts),
                reach=tuple((float(away[p[0]]), float(away[p[-1]])) for p in parts))


class Shard:
    """Vectors of one dimension, in trees of similar length: next to a very
    long vector, rounding would hide how the short ones differ."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], np.ascontiguousarray(vectors[order])
        # Equal vectors are searched as one, by the row of their smallest id.
        whole = self.vectors.view(f"V{self.vectors.shape[1] * 8}").ravel()
        _, first, group = np.unique(whole, return_index=True, return_inverse=True)
        self.copies = np.argsort(first[group], kind="stable")
        self.starts = np.searchsorted(first[group][self.copies], np.arange(len(ids) + 1))
        lengths = np.linalg.norm(self.vectors[first], axis=1)
        size = np.frexp(lengths)[1]
        self.trees = []
        for one in np.unique(size)[::-1]:
            rows, longest = first[size == one], lengths[size == one].max()
            points = self.vectors[rows] / longest
            rest = np.sqrt(np.maximum(1 - (points ** 2).sum(1), 0))
            points = np.hstack([points, rest[:, None]])
            self.trees.append((longest, rows, points, build_tree(points, np.arange(len(rows)), leaf_rows)))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, ...]:
        """Query ids, vector ids and inner products of each query's best ``k``."""
        # One more, as the query itself may be among them.
        search = Search(self.vectors, queries, k + 1, factor)
        for tree in self.trees:
            search.run(*tree)
        out = []
        for q, (found, scores) in enumerate(zip(search.found, search.scores)):
            held = [self.copies[self.starts[r]:min(self.starts[r + 1], self.starts[r] + k + 1)] for r in found if r >= 0]
            rows, scores = np.concatenate(held), np.repeat(scores[:len(held)], list(map(len, held)))
            other = self.ids[rows] != query_ids[q]
            ids, scores = self.ids[rows[other]], scores[other]
            best = np.lexsort((ids, -scores))[:k]
            out.append((np.full(len(best), query_ids[q]), ids[best], scores[best]))
        return tuple(map(np.concatenate, zip(*out)))


class Search:
    """The ``keep`` best rows of ``vectors`` for many queries at once, by exact
    inner product and then by row."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, keep: int, factor: float):
        self.vectors, self.queries, self.keep, self.factor = vectors, queries, keep, factor
        self.lengths = np.linalg.norm(queries, axis=1)
        self.units = np.hstack([queries / self.lengths[:, None], np.zeros((len(queries), 1))])
        self.scores = np.full((len(queries), keep), -np.inf)
        self.found = np.full((len(queries), keep), -1)
        # What rounding may change in products of vectors no longer than one.
        self.slack = 16 * (queries.shape[1] + 8) * np.finfo(float).eps

    def run(self, longest: float, rows: np.ndarray, points: np.ndarray, tree: Node) -> None:
        """Search one tree, whose ``points`` are ``rows`` divided by ``longest``."""
        self.longest, self.rows, self.points = longest, rows, points
        self.visit(tree, np.arange(len(self.queries)))

    def least(self, active: np.ndarray) -> np.ndarray:
        """The cosine-like score that a point of this tree must reach."""
        return self.scores[active, -1] / self.lengths[active] / self.longest

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.rows is not None:
            self.compare(node.rows, active)
            return
        away = np.linalg.norm(self.units[active] - node.vantage, axis=1)
        first = (away >= node.middle).astype(int)
        for side in (0, 1):
            self.visit(node.halves[side], active[first == side])
        for side in (0, 1):
            nearest, farthest = node.reach[side]
            gap = np.maximum(np.maximum(nearest - away, away - farthest), 0)
            open_ = (self.factor * gap) ** 2 <= 2 - 2 * self.least(active) + self.slack
            self.visit(node.halves[side], active[(first != side) & open_])

    def compare(self, leaf: np.ndarray, active: np.ndarray) -> None:
        """Take in all points of a leaf that may be among the best."""
        near = self.units[active] @ self.points[leaf].T
        least = self.least(active)
        new = np.isneginf(least)
        if new.any() and len(leaf) > self.keep:
            least[new] = np.partition(near[new], -self.keep, axis=1)[:, -self.keep]
        asked, at = np.nonzero(near >= (least - self.slack)[:, None])
        if not len(asked):
            return
        rows = self.rows[leaf[at]]
        # Row by row, so that equal products tie exactly.
        scores = np.concatenate([(self.vectors[rows[i:i + PAIRS]] * self.queries[active[asked[i:i + PAIRS]]]).sum(1)
                                 for i in range(0, len(rows), PAIRS)])
        touched, asked = np.unique(asked, return_inverse=True)
        queries = active[touched]
        owner = np.concatenate([np.repeat(np.arange(len(touched)), self.keep), asked])
        scores = np.concatenate([self.scores[queries].ravel(), scores])
        rows = np.concatenate([self.found[queries].ravel(), rows])
        order = np.lexsort((rows, -scores, owner))
        best = order[np.searchsorted(owner[order], np.arange(len(touched)))[:, None] + np.arange(self.keep)]
        self.scores[queries], self.found[queries] = scores[best], rows[best]


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """For every row that ``is_query`` marks, the ``k`` other rows with the
    largest inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Null ids and vectors that are
    null, zero or not finite take no part; ties go to the smaller id; vectors of
    different dimensions are never neighbours. A ``factor`` of one searches
    exactly; larger ones prune more. Each vector is sent to one shard, and each
    query passes every shard in small batches.
    """
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.size("embedding").alias("dimension"), is_query.alias("is_query"))
    shards = max(LEAST_SHARDS, -(-good.count() // SHARD_ROWS))
    columns = "shard", "dimension", "asks", "vec_id", "embedding"
    stored = good.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    asking = good.where("is_query").select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"))
    dealt = (stored.select(*columns).unionByName(asking.select(*columns))
             .repartition(shards, "shard").sortWithinPartitions("shard", "dimension", "asks"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's vectors come first, then its queries."""
        place, held, shard = None, [], None
        for batch in slices(batches, 2_048):
            keys = np.stack([batch.column(c).cast(pa.int64()).to_numpy(zero_copy_only=False) for c in columns[:3]], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                *here, asks = keys[start]
                part = batch.slice(start, end - start)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                points = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
                if here != place:
                    place, held, shard = here, [], None
                if not asks:
                    held.append((ids, points))
                    continue
                if held:
                    shard, held = Shard(*map(np.concatenate, zip(*held))), []
                if shard:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, shard.nearest(ids, points, k, factor))),
                                                     ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings."""
    return nearest_by_inner_product(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
