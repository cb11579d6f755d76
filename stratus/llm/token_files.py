"""Tokenised corpora as Parquet files.

Documents are encoded in ascending order of their id and written with their
tokens as a list column: dictionary-encoded token ids, delta-encoded
positions, row groups and pages of a set size, and page indexes, so that a
reader can fetch some columns or a range of documents without the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.tables import read_corpus_table, slices
from stratus.session import scratch_dir

END_ID = 2
# Words whose tokens a worker remembers before it starts anew: about 100 MB.
KNOWN_WORDS = 2_000_000
# Groups of words that are encoded at a time: the tokenizer's own results take about 100 bytes a token.
GROUPS = 50
# Stands between words that are encoded together: a control character, rare in texts.
MARK = "\x01"
# Layout of the files: writer version 2 encodes integers as deltas where no
# dictionary is used; page indexes are always written.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}


# Steps of a tokenizer that treat each word alike, whatever stands around it.
WORDWISE_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents", "BertNormalizer")
ONE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
DROP_WHITE_SPACE = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
# Keeps only what it matches, which is never white space.
KEEP_WORDS = {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}}


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer's settings are known to encode each word on its own."""
    settings = json.loads(tokenizer.to_str())

    def steps(part: dict | None, inner: str) -> list[dict]:
        if part is None:
            return []
        return [s for p in part[inner] for s in steps(p, inner)] if part["type"] == "Sequence" else [part]

    first = next(iter(steps(settings["pre_tokenizer"], "pretokenizers")), {"type": None})
    return ((first["type"] in DROP_WHITE_SPACE or first == KEEP_WORDS)
            and all(s["type"] in WORDWISE_NORMALIZERS or s == ONE_SPACE for s in steps(settings["normalizer"], "normalizers"))
            and not any(c.isspace() for t in settings["added_tokens"] for c in t["content"]))


class TextEncoder:
    """Encodes whole texts.

    With a tokenizer that drops white space, each distinct word is encoded
    once and its tokens are remembered; the result is the same.
    """

    def __init__(self, tokenizer: Tokenizer, known_words: int = KNOWN_WORDS):
        self._tokenizer, self._limit = tokenizer, known_words
        self._by_word = drops_white_space(tokenizer)
        self._words, self._tokens = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        self._mark = mark[0] if len(mark) == 1 else None

    def _ids(self, rows: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self._tokenizer.encode_batch_fast(rows, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The tokens of each word. Many words are encoded as one text, with a mark after each."""
        groups = [words[at:at + 100] for at in range(0, len(words), 100)]
        flat, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for at in range(0, len(groups), GROUPS):
            some = groups[at:at + GROUPS]
            for group, ids in zip(some, self._ids([f" {MARK} ".join([*g, ""]) for g in some])):
                ends = np.flatnonzero(ids == self._mark) if self._mark is not None else []
                if len(ends) == len(group):
                    flat.append(np.delete(ids, ends))
                    sizes.append(np.diff(ends, prepend=-1) - 1)
                else:  # a word has the token of the mark itself
                    each = self._ids(group)
                    flat += each
                    sizes.append(np.array([len(e) for e in each]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(flat)))

    def _places(self, words: pa.Array) -> pa.Array:
        """Where the tokens of distinct words are remembered; unknown words are encoded first."""
        at = pc.index_in(words, self._words)
        if at.null_count:
            if len(self._words) + at.null_count > self._limit:
                self._words, self._tokens, at = self._words[:0], self._tokens[:0], pa.nulls(len(words), pa.int32())
            new = words.filter(at.is_null())
            self._tokens = pa.concat_arrays([self._tokens, self._encode_words(new.to_pylist())])
            self._words = pa.concat_arrays([self._words, new])
            at = pc.index_in(words, self._words)
        return at

    def encode(self, rows: pa.Array | list[str], end_id: int) -> list[np.ndarray]:
        """Token ids of each text, followed by ``end_id``; a null text counts as empty."""
        rows = (rows if isinstance(rows, pa.Array) else pa.array(rows, pa.string())).fill_null("")
        if not self._by_word:
            return [np.append(ids, np.int32(end_id)) for ids in self._ids(rows.to_pylist())]
        split = pc.ascii_split_whitespace(rows)
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary)
        tokens = self._tokens.take(places.take(words.indices))
        flat, bounds = tokens.values.to_numpy(), tokens.offsets.to_numpy()[split.offsets.to_numpy()]
        return [np.append(flat[a:b], np.int32(end_id)) for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a Python worker: its known words serve all of the worker's tasks."""
    return TextEncoder(Tokenizer.from_str(tokenizer_json))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` and write the files to ``path``.

    Columns: ``part`` (files in order), ``doc_id``, ``start_in_part`` (tokens
    of the part before this document), ``n_tokens`` and ``tokens``. Null and
    empty texts give the end token alone; repeated ids follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def per_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, start = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, 5_000):
            rows = encoder.encode(batch.column("text"), end_id)
            sizes = np.array([len(r) for r in rows], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part, np.int32)), batch.column("doc_id"), pa.array(starts),
                 pa.array(sizes), _lists(rows)], ["part", "doc_id", "start_in_part", "n_tokens", "tokens"])
            del rows
            pa.default_memory_pool().release_unused()  # else the worker keeps the most that any batch took

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(per_part, f"part int, doc_id {kind}, start_in_part long, n_tokens long, tokens array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``
    and ``tokens`` of the files in ``path``."""
    rows = spark.read.parquet(path)
    # One row a part: the running sum over parts never sees documents.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One number a file: small enough for every task, so the tokens aren't shuffled.
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                                            "n_tokens", "tokens")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the crc32 of each list as little-endian 32-bit integers."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(per_batch, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and describe them."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file or default_tokenizer_file())
    return checksums(read_token_files(spark, path))
