"""Language-model scores: how much more a text resembles a target than the corpus.

Two bigram models share one vocabulary, every word of the corpus: one counts
the target texts, the other the whole corpus. A text's score is the mean
difference of its per-token losses under the two (Moore and Lewis, 2010): the
lower, the closer to the target.

The counts grow with the corpus, so no task holds them all. Texts are packed
into pieces; a piece asks once for each distinct word and bigram that it holds,
the counts are added up in shards, and the answers return to the piece. Only
the words of a piece are stored; its bigrams are derived from them anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import Cached, read_corpus_table, texts, write_and_reread
from stratus.operators.joins import bounded_broadcast

# Tokens after which a piece of texts is closed; a text is never split.
PIECE_TOKENS = 500_000
# Shards of the counts: at least so many, and one for so many characters.
LEAST_SHARDS = 256
SHARD_CHARS = 15_000_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")
# What stands before the first token of a text.
START = 0


def tokens(text: str) -> list[str]:
    """Lower-case words and runs of marks."""
    return _TOKEN.findall(text.lower())


def word_key(word: str) -> int:
    """An even 64-bit hash of a word, never ``START``."""
    return (int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little") & ~1) or 2


def bigram_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Odd 64-bit hashes of words after their predecessors."""
    return (before * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)


def squeeze(values: np.ndarray) -> bytes:
    """Rows of numbers, compressed byte plane by byte plane: high bytes are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(data: bytes, kind: type, columns: int = 1) -> np.ndarray:
    """The rows of ``squeeze``, each with so many ``columns``."""
    size, width = int.from_bytes(data[:8], "little"), columns * np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8) if size else np.empty(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(kind).reshape(-1, columns)


def _pack(piece: int, ids: pa.Array, sizes: list[int], targets: list[bool], words: np.ndarray) -> pa.RecordBatch:
    """One piece as a row: its texts as numbers of words, small for frequent
    words, and the keys of these words."""
    keys, at, n = np.unique(words, return_inverse=True, return_counts=True)
    often = np.argsort(-n, kind="stable")
    number = np.empty(len(keys), np.uint32)
    number[often] = np.arange(len(keys))
    packed = [squeeze(np.array([sizes, targets], np.int64).T), squeeze(number[at]), squeeze(keys[often])]
    return pa.RecordBatch.from_arrays(
        [pa.array([piece], pa.int64()), *(pa.array([p], pa.binary()) for p in packed),
         pa.array([ids.to_pylist()], pa.list_(ids.type))], ["piece", "texts", "words", "word_keys", "doc_ids"])


def grams(texts: bytes, words: bytes, word_keys: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a piece holds: the sizes of its texts, which of them are targets,
    its distinct keys in order, and the number of the key of each start of a
    text, then of each token, then of each bigram."""
    sizes, target = unsqueeze(texts, np.int64, 2).T
    found = unsqueeze(word_keys, np.uint64)[:, 0][unsqueeze(words, np.uint32)[:, 0]]
    filled = sizes > 0
    before = np.roll(found, 1)
    before[(np.cumsum(sizes) - sizes)[filled]] = START
    keys, at = np.unique(np.concatenate([np.full(filled.sum(), START, np.uint64), found, bigram_keys(before, found)]),
                         return_inverse=True)
    return sizes, target > 0, keys, at


def pack_texts(docs: DataFrame) -> DataFrame:
    """All of ``docs`` (``doc_id``, ``text``, ``is_target``) in pieces."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_of, piece = Cached(word_key), TaskContext.get().partitionId() << 32
        for batch in batches:
            targets, sizes, words, start, held = batch.column("is_target").to_pylist(), [], [], 0, 0
            for row, text in enumerate(texts(batch), 1):
                found = tokens(text)
                held += len(found)
                sizes.append(len(found))
                words.append(np.fromiter(map(key_of.__getitem__, found), np.uint64, len(found)))
                if row == batch.num_rows or held >= PIECE_TOKENS:
                    yield _pack(piece, batch.column("doc_id")[start:row], sizes, targets[start:row], np.concatenate(words))
                    piece, start, held, sizes, words = piece + 1, row, 0, [], []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "is_target").mapInArrow(
        per_batch, f"piece long, texts binary, words binary, word_keys binary, doc_ids array<{kind}>")


def ask_counts(packed: DataFrame, shards: int) -> DataFrame:
    """The distinct keys of each piece, as steps from one to the next, with
    their counts in all and in target texts, by shard."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, *held in zip(*batch.columns):
                sizes, target, keys, at = grams(*(h.as_py() for h in held))
                per_token = np.repeat(target, sizes)
                asks = np.concatenate([target[sizes > 0], per_token, per_token])
                counts = np.stack([np.bincount(x, minlength=len(keys)) for x in (at, at[asks])], 1)
                # Shards are ranges of the sorted keys, so answers in order of shard are in order of key.
                shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
                held, first = np.unique(shard, return_index=True)
                cut = lambda values: np.split(values, first[1:]) if len(held) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([piece.as_py()] * len(held), pa.int64()), pa.array(held),
                     pa.array([squeeze(np.diff(k, prepend=np.uint64(0))) for k in cut(keys)], pa.binary()),
                     pa.array(list(map(squeeze, cut(counts))), pa.binary())], ["piece", "shard", "keys", "counts"])

    return packed.select("piece", "texts", "words", "word_keys").mapInArrow(
        per_batch, "piece long, shard int, keys binary, counts binary")


def add_up(asked: DataFrame) -> DataFrame:
    """Answer every piece with the counts of its keys over all pieces.

    ``counts`` has two numbers a key: of the corpus and of the target texts.
    One row a shard without a ``piece`` has its distinct ``words`` and how
    often they occur, ``n`` and ``n_target``.
    """

    def per_shard(asked: pa.Table) -> pa.Table:
        each = [np.cumsum(unsqueeze(k, np.uint64)[:, 0], dtype=np.uint64) for k in asked["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(each), return_inverse=True)
        counts = np.concatenate([unsqueeze(c, np.int64, 2) for c in asked["counts"].to_pylist()])
        total = np.zeros((len(keys), 2), np.int64)
        np.add.at(total, at, counts)
        answers = list(map(squeeze, np.split(total[at], np.cumsum([len(k) for k in each])[:-1])))
        word = (keys % np.uint64(2) == 0) & (keys != START)
        nothing = [None] * len(answers)
        return pa.table({
            "piece": pa.array([*asked["piece"].to_pylist(), None], pa.int64()),
            "shard": pa.array([*asked["shard"].to_pylist(), None], pa.int32()),
            "counts": pa.array([*answers, None], pa.binary()),
            "words": pa.array([*nothing, int(word.sum())], pa.int64()),
            "n": pa.array([*nothing, int(total[word, 0].sum())], pa.int64()),
            "n_target": pa.array([*nothing, int(total[word, 1].sum())], pa.int64())})

    return asked.groupBy("shard").applyInArrow(
        per_shard, "piece long, shard int, counts binary, words long, n long, n_target long")


def bigram_losses(alone: np.ndarray, before: np.ndarray, after: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Minus the log chance of tokens after their predecessors.

    ``alone`` and ``before`` count the token and its predecessor, ``after``
    both together. Bigram chances are interpolated with word chances at a
    prior weight of two: rare predecessors lean on the word chance.
    """
    chance = (alone + 0.5) / (total + 0.5 * vocabulary)
    return -np.log((after + 2.0 * chance) / (before + 2.0))


def score_against_target(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Cross-entropy difference of every whole text of ``docs``.

    ``target_ids`` lists the ``doc_id`` of the target texts. Returns
    ``doc_id``, ``n_tokens``, ``target_loss``, ``corpus_loss`` (mean nats a
    token) and ``score``, their difference. A text without tokens, null texts
    included, has null losses and score. Both models count every word and
    bigram of all rows.
    """
    targets = target_ids.select("doc_id").dropDuplicates().withColumn("is_target", F.lit(True))
    # While there are few target texts, their ids go to the texts, which stay where they are.
    marked = docs.select("doc_id", "text").join(bounded_broadcast(targets), "doc_id", "left").withColumn(
        "is_target", F.coalesce("is_target", F.lit(False)))
    shards = max(LEAST_SHARDS, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS)
    packed = write_and_reread(pack_texts(marked), "packed-texts")
    answers = write_and_reread(add_up(ask_counts(packed, shards)), "gram-counts")
    vocabulary, *totals = answers.where("piece is null").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "n", "n_target"))).first()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def per_piece(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")
        sizes, _, _, at = grams(*(rows[c][0].as_py() for c in ("texts", "words", "word_keys")))
        words, pairs = at[np.count_nonzero(sizes):].reshape(2, -1)
        counts = np.concatenate([np.empty((0, 2), np.int64), *(unsqueeze(c, np.int64, 2) for c in rows["counts"].to_pylist()[1:])])
        text = np.repeat(np.arange(len(sizes)), sizes)
        # The key of START is the smallest, so it has number 0.
        before = np.where(np.diff(text, prepend=-1) > 0, 0, np.roll(words, 1))
        out = {"doc_id": rows["doc_ids"][0].values, "n_tokens": pa.array(sizes)}
        for name, column in (("target_loss", 1), ("corpus_loss", 0)):
            n = counts[:, column]
            losses = bigram_losses(n[words], n[before], n[pairs], totals[column], vocabulary)
            mean = np.bincount(text, losses, len(sizes)) / np.maximum(sizes, 1)
            out[name] = pa.array(mean, pa.float64(), mask=sizes == 0)
        return pa.table(out)

    pieces = packed.withColumn("shard", F.lit(-1))  # before all answers
    scored = pieces.unionByName(answers.where("piece is not null").select("piece", "shard", "counts"), allowMissingColumns=True
                                ).groupBy("piece").applyInArrow(
        per_piece, f"doc_id {id_type}, n_tokens long, target_loss double, corpus_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("corpus_loss"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against the documents labelled as good."""
    good = read_corpus_table(spark, data_dir, "labels").where("quality = 1")
    return score_against_target(read_corpus_table(spark, data_dir, "documents"), good)
