"""Benchmark decontamination: find and remove test passages in training text.

Every window of ten consecutive words of a benchmark item is looked up in
every window of the documents. The windows of the benchmark form a hash table
that is sent to all tasks while it is small; a hash join compares the words
themselves, so a hash collision is never a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_corpus_table
from stratus.operators.joins import bounded_broadcast

WINDOW = 10
# Words are runs of ASCII letters and digits and of everything outside ASCII.
# The pattern applies to lower-cased text; in the original, A-Z belong to words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text column, A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def windows(text: str, *lengths: int, whole_if_short: bool = False) -> Column:
    """Every run of each of ``lengths`` consecutive words of a text: structs of
    the ``length``, the first word's position ``start`` (from 1) and the words
    joined by spaces, ``window``. With ``whole_if_short``, a text with fewer
    words, but not none, is one window."""

    def runs(found: Column, n: int) -> Column:
        n_words = F.size(found)
        last = F.greatest(n_words - n, F.lit(0)) if whole_if_short else n_words - n
        starts = F.when((n_words > 0) & (last >= 0), F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        # Positions past the end give nulls, which the joined string leaves out.
        return F.transform(starts, lambda i: F.struct(
            F.least(F.lit(n), n_words).alias("length"), (i + 1).alias("start"),
            F.concat_ws(" ", *(F.get(found, i + k) for k in range(n))).alias("window")))

    # Bound to a lambda's variable, the words are cut once a text.
    return F.transform(F.array(words(text)), lambda w: F.flatten(F.array(*(runs(w, n) for n in lengths))))[0]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark with the items that hold them.

    An item with fewer words than a window, but not none, is one window.
    """
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.explode(windows("text", window, whole_if_short=True)).alias("w"))
            .groupBy("w.length", "w.window").agg(F.collect_set("item_id").alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold benchmark windows: ``doc_id``, the hit word ranges
    ``spans`` (``start``, ``end``, from 1, inclusive, merged and in order), the
    number ``n_hit`` of words in them, and the ``items`` they come from.

    Rows that share an id are taken together. Null ids are grouped as one.
    """
    known = benchmark_windows(benchmark, window)
    # Short items make windows of their own length; at most ``window`` lengths exist.
    lengths = [r[0] for r in known.select("length").distinct().orderBy("length").collect()] or [window]
    table = bounded_broadcast(known)
    hits = (docs.select("doc_id", F.explode(windows("text", *lengths)).alias("w")).select("doc_id", "w.*")
            .join(table, ["length", "window"]))
    # One row per window of a document that hits: bounded by its own words.
    grouped = hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length") - 1).alias("end")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    merged = F.aggregate(
        "hits", F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, h: F.when(
            (F.size(done) > 0) & (h["start"] <= F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + 1),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                     F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                                      F.greatest(F.try_element_at(done, F.lit(-1))["end"], h["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(h))))
    spans = grouped.select("doc_id", merged.alias("spans"), "items")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"] + 1)
    return spans.withColumn("n_hit", n_hit)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    hit = find_hits(docs, benchmark, window).select("doc_id")
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, their texts without the words of benchmark windows.

    A removed word takes the separators before it along; everything else
    stays as it was, clean and null texts included.
    """
    hit = find_hits(docs, benchmark, window).select(F.col("doc_id").alias("hit_id"), "spans")
    # Packed in a struct, the documents' columns can't clash with those of the hits.
    packed = docs.select(F.struct(*docs.columns).alias("doc"))
    pieces = F.regexp_extract_all("doc.text", F.lit(rf"[{_BETWEEN}]*[^{_BETWEEN}]+"), F.lit(0))
    rest = F.regexp_extract("doc.text", rf"[{_BETWEEN}]*\z", 0)
    kept = F.filter(pieces, lambda p, i: ~F.exists("spans", lambda s: (i + 1 >= s["start"]) & (i + 1 <= s["end"])))
    cut = F.when(F.col("spans").isNotNull(), F.concat(F.array_join(kept, ""), rest)).otherwise(F.col("doc.text"))
    joined = packed.join(hit, packed["doc.doc_id"].eqNullSafe(hit["hit_id"]), "left")
    return joined.select(*((cut if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and whose."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hits = find_hits(docs, read_corpus_table(spark, data_dir, "benchmark"))
    sizes = docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words"))
    items = F.coalesce("items", F.expr("cast(array() as array<string>)"))
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
