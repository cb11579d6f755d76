"""Mix the sources of a corpus to target weights.

Each source is cut into random blocks, more of them in larger corpora, and a target decides
how many of them the mix draws, pass after pass over the source. The drawn
blocks are dealt to the output shards by a splitting tree: every node hands a
random half of its blocks to either side, so the number of blocks that a side
gets of each source follows the multivariate hypergeometric distribution and
adds up exactly. Within a shard the documents are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.tables import read_corpus_table, write_and_reread

WORD = r"[^\x20\x09-\x0D]+"
# Blocks a source: at least so many, and one for so many documents of the corpus.
LEAST_BLOCKS = 1024
BLOCK_DOCUMENTS = 4_096
WORDS_PER_SHARD = 4_000_000
MAX_PASSES = 2


def word_count(text: str) -> Column:
    """White-space separated words of a text; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """Words that the mix wants of each source.

    ``sizes`` has a row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, take the ``weights`` in turn and divide
    ``share`` times all words by them. No source gives more than
    ``MAX_PASSES`` times its size; what it can't give goes to the others by
    weight. Sources fill up in the order of their size per weight. Taking
    full ones out raises the others' words per weight, taking out any other
    would lower it, so the highest such level is the one that holds.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", weight).withColumn("cap", MAX_PASSES * F.col("source_size"))
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def draw_blocks(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """The blocks that the mix takes: one row per block and pass.

    ``blocks`` has the ``words`` of each ``source`` and ``block``. A pass
    visits the blocks of a source in an order of its own; ``missing`` is null
    but for the last block, which gives only the words still missing.
    """
    passes = blocks.join(targets, blocks["source"].eqNullSafe(targets["source"])).drop(targets["source"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))).alias("pass"))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "source", "pass", "block"), "block")
    before = F.sum("words").over(order) - F.col("words") + F.col("pass") * F.col("source_size")
    missing = F.floor(F.col("target") - before + 1e-6).cast("long")
    return (passes.where("words > 0").withColumn("missing", missing).where("missing > 0")
            .select("source", "block", "pass", F.when(F.col("missing") < F.col("words"), F.col("missing")).alias("missing")))


def document_key(seed: int, doc_id: str, text: str) -> Column:
    """What a document's place in its block depends on."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def document_order(turn: Column, key: Column) -> Column:
    """The place of a document within its block in one pass."""
    return F.xxhash64(turn, key)


def find_edges(docs: DataFrame, drawn: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Where the last block of a source stops: documents before ``edge`` in
    its order are taken whole, the one at ``edge`` gives ``left`` words.

    Rows with equal id and text have one place and share what is left.
    """
    last = drawn.where("missing is not null").select(F.col("source").alias("last_source"), F.col("block").alias("last_block"), "pass", "missing")
    own = docs.select("source", "doc_id", "text", block_of(blocks, seed).alias("block"))
    placed = (own.join(F.broadcast(last), own["source"].eqNullSafe(last["last_source"]) & (own["block"] == last["last_block"]))
              .select("source", "block", "pass", "missing", word_count("text").alias("size"),
                      document_order(F.col("pass"), document_key(seed, "doc_id", "text")).alias("edge"))
              .where("size > 0").groupBy("source", "block", "pass", "missing", "edge")
              .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies")))
    before = F.sum("size").over(Window.partitionBy("source", "block", "pass").orderBy("edge")) - F.col("size")
    return (placed.withColumn("left", F.col("missing") - before).where("left >= 0 and left < size")
            .select(F.col("source").alias("edge_source"), F.col("block").alias("edge_block"), F.col("pass").alias("edge_pass"),
                    "edge", F.floor(F.col("left") / F.col("copies")).cast("long").alias("left")))


def deal_to_shards(drawn: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal blocks to ``2 ** depth`` shards by repeated random halving."""
    drawn = drawn.withColumn("shard", F.lit(0))
    for level in range(depth):
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "pass"),
                                                "source", "block", "pass"))
        right = (2 * rank > F.count(F.lit(1)).over(node)).cast("int")
        drawn = drawn.withColumn("right", right).withColumn("shard", 2 * F.col("shard") + F.col("right")).drop("right")
    return drawn


def plan_mix(docs: DataFrame, weights: list[float], share: float, seed: int,
             words_per_shard: int = WORDS_PER_SHARD) -> tuple[DataFrame, DataFrame, Column]:
    """Targets per source; per source and block its ``draws``: structs of
    ``pass``, ``shard``, and of a last block ``edge`` and ``left``; and the block
    of a document. Blocks are far fewer than documents."""
    count = max(LEAST_BLOCKS, docs.count() // BLOCK_DOCUMENTS)
    blocks = write_and_reread(
        docs.select("source", block_of(count, seed).alias("block"), word_count("text").alias("size"))
        .groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share)
    total = blocks.agg(F.sum("words")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total * share / words_per_shard, 1))))
    drawn = draw_blocks(blocks, targets, seed)
    edges = find_edges(docs, drawn, count, seed)
    dealt = deal_to_shards(drawn, depth, seed).join(
        edges, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("block") == F.col("edge_block")) & (F.col("pass") == F.col("edge_pass")), "left")
    plan = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "edge", "left"))).alias("draws"))
    return targets, plan, block_of(count, seed)


def block_of(blocks: int, seed: int) -> Column:
    """The random block of a document in its source."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")


def taken_words(size: Column, draw: Column, key: Column) -> Column:
    """Words that one draw takes of a document."""
    place = document_order(draw["pass"], key)
    return (F.when(draw["edge"].isNull() | (place < draw["edge"]), size)
            .when(place == draw["edge"], F.least(size, draw["left"])).otherwise(F.lit(0).cast("long")))


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.5, seed: int = 1,
                  words_per_shard: int = WORDS_PER_SHARD) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document that is drawn in two passes appears twice. One document a
    source, where its words reach the target, gives only its first words
    (``n_chars``, if there, follows); all others are whole.
    Rows come shard by shard, each shard shuffled by a hash. A null source
    counts as a source; documents without words are not drawn.
    """
    _, plan, block = plan_mix(docs, weights, share, seed, words_per_shard)
    # Packed in a struct, the documents' columns can't clash with those of the plan.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), block.alias("own_block"))
    drawn = (packed.join(plan, packed["doc.source"].eqNullSafe(plan["source"]) & (packed["own_block"] == plan["block"]))
             .select("doc", F.explode("draws").alias("draw")).withColumn("size", word_count("doc.text"))
             .withColumn("taken", taken_words(F.col("size"), F.col("draw"), document_key(seed, "doc.doc_id", "doc.text")))
             .where("taken > 0"))
    pieces = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(pieces, 1, F.col("taken").cast("int")), "")
                  ).otherwise(F.col("doc.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return (drawn.repartition("draw.shard", F.pmod(F.xxhash64("doc.doc_id"), F.lit(8)))
            .sortWithinPartitions("draw.shard", F.xxhash64(F.lit(seed), "doc.doc_id", "draw.pass"))
            .select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns)))


def mixed_sources(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Per document, how many of its words the mix takes.

    Sources weigh 5, 2 and 1 in turn, and the mix is half as large again as
    the corpus.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    targets, plan, block = plan_mix(docs, [5, 2, 1], 1.5, seed)
    sized = docs.select("doc_id", document_key(seed, "doc_id", "text").alias("key"), "source", word_count("text").alias("size"), block.alias("block"))
    plan = plan.select(F.col("source").alias("plan_source"), F.col("block").alias("plan_block"), "draws")
    targets = targets.withColumnRenamed("source", "target_source")
    taken = F.aggregate("draws", F.lit(0).cast("long"),
                        lambda n, d: n + taken_words(F.col("size"), d, F.col("key")))
    return (sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"]) & (sized["block"] == plan["plan_block"]), "left")
            .join(targets, sized["source"].eqNullSafe(targets["target_source"]))
            .select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"),
                    "source", F.transform("draws", lambda d: d["shard"]).alias("shards")))
