"""Near duplicates: an exact similarity join on the word n-grams of documents.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least three quarters.

1. Shingles are hashed, and the hashes order them. Of two linked sets, the
   first shingles of each must share several (prefix filter), so only those are
   compared across the corpus. Most documents share none and drop out.
2. Documents that share first shingles meet in small groups. A group stores
   its sets in a prefix tree, common shingles first, and each set walks the
   tree: shared beginnings are compared once, and a branch is left when the
   shingles that remain can't make up for those that differ.
3. The links found join documents to components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.tables import Cached, read_corpus_table, slices, texts, write_and_reread
from stratus.operators.joins import bounded_broadcast

SHINGLE = 5
# Documents that one prefix tree holds; larger groups are compared block by block.
BLOCK = 1_024
# Bytes that mark which of the sets walking a prefix tree together hold which shingles.
MARKS = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    Words end at ASCII white space, A-Z count as lower case. A shorter text
    is one shingle, a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total = (total ^ (total >> np.uint64(29))) * _MIX + ids[k:len(ids) - length + 1 + k]
    total = (total ^ (total >> np.uint64(32))) * _MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def prefix_length(n: int) -> int:
    """First shingles of a set that are compared. A set lacks at most a
    quarter of its shingles in a linked one, so ``n // 8 + 1`` of these or
    more are shared with it."""
    return min(n, n // 4 + n // 8 + 1)


def least_shared(n: Column) -> Column:
    """Of the first shingles of a set of ``n``, those that it shares with the
    first ones of any linked set: as many as the smaller set guarantees."""
    return F.floor(3 * n / 32) + 1


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number ``n`` of distinct shingles, and a hash ``set_key`` of the set."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cached(xxhash.xxh3_64_intdigest)
        for batch in slices(batches):
            sets = [shingles(t, hashes) for t in texts(batch)]
            keys = [np.int64(xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(per_batch, "doc_id long, n long, set_key long")


def _send_first_shingles(buckets: int):
    """Deal the first shingles of each batch to buckets, packed in arrays.

    Within a bucket 32 bits tell shingles apart; a rare collision only adds a
    candidate. Equal sets of a batch are sent once.
    """

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cached(xxhash.xxh3_64_intdigest)
        for batch in batches:
            first = {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                found = shingles(text, hashes)
                if doc_id is not None and len(found):
                    key = xxhash.xxh3_128_digest(found.tobytes())
                    if key not in first or doc_id < first[key][0]:
                        first[key] = doc_id, found[:prefix_length(len(found))].copy()
            if not first:
                continue
            owners = np.repeat(np.array([d for d, _ in first.values()], np.int64), [len(s) for _, s in first.values()])
            sent = np.concatenate([s for _, s in first.values()])
            bucket = (sent % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            sent = (sent // np.uint64(buckets)).astype(np.uint32)[order]
            owners, ends = owners[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(ends))
            cut = lambda x: pa.array([x[ends[b]:ends[b + 1]].tobytes() for b in used], pa.binary())
            base = owners.min()
            narrow = np.uint32 if owners.max() - base < 1 << 32 else np.uint64
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), cut(sent), pa.array(np.full(len(used), base)),
                 cut((owners - base).astype(narrow))], ["bucket", "shingles", "base", "owners"])

    return per_batch


def _meet(table: pa.Table) -> pa.Table:
    """For each shingle of a bucket that several documents share, its documents
    meet at the smallest of them; counts how many shingles lead there."""
    found = np.concatenate([np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()])
    owners = []
    for base, packed, sent in zip(*(table[c].to_pylist() for c in ("base", "owners", "shingles"))):
        narrow = np.uint32 if len(packed) == len(sent) else np.uint64
        owners.append(np.frombuffer(packed, narrow).astype(np.int64) + base)
    owners = np.concatenate(owners)
    order = np.lexsort((owners, found))
    found, owners = found[order], owners[order]
    new = np.append(True, found[1:] != found[:-1])
    group = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    shared = (owners[np.append(starts[1:], len(found)) - 1] != owners[starts])[group]
    pairs = np.stack([owners[shared], owners[starts][group][shared]], 1)
    pairs, counts = np.unique(pairs, axis=0, return_counts=True) if len(pairs) else (pairs, np.empty(0, np.int64))
    return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(counts)], ["doc_id", "meets", "shared"])


def meeting_points(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``doc_id``, its ``n`` and where it ``meets`` all documents that it may link with.

    A linked pair shares at least ``least_shared`` first shingles. A document
    that shares fewer with all others together has no links. Of the others,
    each may skip the places that fewer than half of that number lead to: one
    place stays that neither document of a pair skips.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.select("doc_id", "text").mapInArrow(
        _send_first_shingles(buckets), "bucket int, shingles binary, base long, owners binary")
    met = (sent.groupBy("bucket").applyInArrow(_meet, "doc_id long, meets long, shared long")
           .groupBy("doc_id", "meets").agg(F.sum("shared").alias("shared")))
    every = Window.partitionBy("doc_id")
    fewest_first = every.orderBy("shared", F.desc("meets")).rowsBetween(Window.unboundedPreceding, 0)
    return (met.join(sizes.select("doc_id", "n"), "doc_id").withColumn("least", least_shared(F.col("n")))
            .withColumn("all", F.sum("shared").over(every)).withColumn("up_to_here", F.sum("shared").over(fewest_first))
            .where((F.col("all") >= F.col("least")) & (2 * F.col("up_to_here") >= F.col("least")))
            .select("doc_id", "meets", "n"))


def comparison_groups(places: DataFrame) -> DataFrame:
    """The groups in which documents are compared: ``doc_id`` with ``meets``,
    ``band``, ``i`` and ``j``.

    Where many meet, only sets of similar size are compared: linked sizes are
    in the same or in neighbouring bands, and group ``band`` holds the bands
    ``band - 1`` and ``band``. What is still large is cut into blocks, and
    every pair of blocks is a group, so no group outgrows a task.
    """
    crowds = places.groupBy("meets").agg(F.count("*").alias("crowd")).where("crowd > 1")
    # Slightly over four thirds, so that rounding never parts a linked pair.
    own_band = F.floor(F.log("n") / F.log(F.lit(1.34))).cast("int")
    bands = F.when(F.col("crowd") > BLOCK, F.array(own_band, own_band + 1)).otherwise(F.array(F.lit(0)))
    banded = places.join(crowds, "meets").select("doc_id", "meets", F.explode(bands).alias("band"))
    sizes = banded.groupBy("meets", "band").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    return (banded.join(sizes, ["meets", "band"]).withColumn("blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "meets", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def links(overlap, n, m):
    """Whether sets of ``n`` and ``m`` shingles are at least 75 % alike; takes numbers or arrays."""
    return 100 * overlap >= 75 * (n + m - overlap)


def link_group(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets a group holds.

    The sets are stored in a prefix tree, with shingles in the order of how
    many sets hold them. Many sets walk the tree together, so that each branch
    is compared with all of them at once. A set leaves a branch when its missing
    shingles rule a link out, or when all sets below are connected with it already.
    """
    _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ends = np.cumsum([0, *map(len, sets)])
    ranked = [np.sort(rank[number[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
    order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
    rows = [ranked[i] for i in order]
    sizes = np.array([len(r) for r in rows])

    # Nodes: the range of sets below, their shared piece, its end, extreme sizes, children.
    nodes, todo = [], [(0, len(rows), 0, -1)]
    while todo:
        low, high, depth, parent = todo.pop()
        one, two = rows[low], rows[high - 1]
        m = min(len(one), len(two))
        differ = np.flatnonzero(one[depth:m] != two[depth:m])
        end = depth + int(differ[0]) if len(differ) else m
        nodes.append((low, high, one[depth:end], end, int(sizes[low:high].min()), int(sizes[low:high].max()), []))
        if parent >= 0:
            nodes[parent][6].append(len(nodes) - 1)
        if high - low > 1:
            # Sets that end here come first and form one leaf each; equal sets do as well.
            heads = np.array([r[end] if len(r) > end else -1 - i for i, r in enumerate(rows[low:high])])
            cuts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1), high - low]
            todo += [(low + a, low + b, end, len(nodes) - 1) for a, b in zip(cuts[:-1], cuts[1:])]

    connected, found = np.arange(len(rows)), []
    shared = int(np.count_nonzero(counts > 1))  # the first ranks; no two sets share others
    together = max(1, MARKS // max(shared, 1))
    for start in range(0, len(rows), together):
        walkers = rows[start:start + together]
        holds = np.zeros((shared, len(walkers)), bool)
        for i, row in enumerate(walkers):
            holds[row[:np.searchsorted(row, shared)], i] = True
        walk = [(0, np.arange(len(walkers)), np.zeros(len(walkers), np.int64))]
        while walk:
            node, who, overlap = walk.pop()
            low, high, piece, end, least, most, below = nodes[node]
            # Each pair is compared once, by the later of its sets.
            stays = who + start > low
            if (connected[low:high] == connected[low]).all():
                stays &= connected[who + start] != connected[low]
            who, overlap = who[stays], overlap[stays]
            piece = piece[:np.searchsorted(piece, shared)]
            if len(who) and len(piece):
                held = holds[piece] if len(who) == len(walkers) else holds[piece[:, None], who]
                overlap = overlap + np.count_nonzero(held, axis=0)
            n = sizes[who + start]
            best = np.clip(n - overlap + end, least, most)  # the size that suits a link best
            stays = links(np.minimum(n, overlap + best - end), n, best)
            who, overlap = who[stays], overlap[stays]
            if len(who) and below:
                walk += [(child, who, overlap) for child in below]
            elif len(who):
                # A leaf is one set, and its overlap is complete.
                parts, one_each = np.unique(connected[who + start], return_index=True)
                found += [(order[start + q], order[low]) for q in who[one_each]]
                connected[np.isin(connected, parts)] = connected[low]
    return found


def _link(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_pylist()
    found = link_group([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]) if len(ids) > 1 else []
    return pa.table([pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())],
                    ["a", "b"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that
    links reach, which is the document's own where nothing links.

    ``doc_id`` is an integer. Documents without words link with nothing, rows
    with a null id are left out, repeated rows appear each.
    """
    sets = write_and_reread(describe_sets(docs.where("doc_id is not null")), "shingle-sets")
    # Equal sets are one: their smallest document stands for them.
    equal = sets.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    places = meeting_points(docs, sets.dropDuplicates(["doc_id"])).join(equal.select(F.col("first").alias("doc_id")), "doc_id")
    places = write_and_reread(places, "meeting-points")

    groups = comparison_groups(places)
    wanted = write_and_reread(groups.select("doc_id").distinct(), "candidates")
    held = docs.select("doc_id", "text").join(bounded_broadcast(wanted), "doc_id", "left_semi")

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cached(xxhash.xxh3_64_intdigest)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingles(t, hashes).tobytes() for t in texts(batch)], pa.binary())],
                ["doc_id", "shingles"])

    stored = write_and_reread(held.mapInArrow(whole_sets, "doc_id long, shingles binary"), "candidate-sets")
    linked = stored.join(groups, "doc_id").groupBy("meets", "band", "i", "j").applyInArrow(_link, "a long, b long")
    copies = sets.join(equal.select("set_key", "first"), "set_key").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    joined = connected_components(linked.unionByName(copies.where("a <> b")))
    return sets.join(joined, sets["doc_id"] == joined["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id."""
    found = similar_documents(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(read_corpus_table(spark, data_dir, "documents"))
