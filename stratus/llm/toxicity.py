"""Toxicity scores by weak supervision.

Many cheap voters (word lists, phrases, and word stems mined from labelled
rows) each say whether a text looks toxic. A generative model of their votes
estimates how accurate each voter is and which voters merely repeat each
other, and turns the votes of a text into a probability. A linear classifier
over the words and stems of a text is then trained on those probabilities, and
it scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import (Cached, bounded_sample, fit_calibration, fold, read_corpus_table,
                                sigmoid, texts, write_and_reread)
from stratus.operators.joins import bounded_broadcast

# Word lists of the fixed voters, lower case.
INSULTS = frozenset("""idiot idiots moron morons loser losers clown clowns scum imbecile jerk fool dumbass
retard idiota imbecil trottel depp abruti crétin connard estúpido cabrón""".split())
CONTEMPT = frozenset("""stupid worthless pathetic disgusting trash garbage useless dumb ugly filthy vermin
wertlos dumm nul débile inútil asqueroso""".split())
PROFANITY = frozenset("""fuck fucking shit bullshit bitch bastard asshole crap damn scheiße arschloch merde
putain mierda puta""".split())
# Phrases of the threat voter, lower case, looked up as they stand.
THREATS = ("kill yourself", "shut up", "go to hell", "drop dead", "i will kill", "hope you die",
           "nobody likes you", "get lost")
AT_SOMEONE = re.compile(r"\byou(?:'re| are)? (?:an? |so |such an? |all )?(\w+)")

STEMS = (3, 4, 5, 6, 7, 8)
# Numbers of distinct words of a text that share a stem, each a feature of its own.
SHARED_BY = (2, 4)
# Mined features vote in groups, by the least share of their texts that is toxic.
PRECISIONS = (0.9, 0.7, 0.4, 0.2)
MAX_FEATURES = 5_000
# Bound of the classifier's training sample, and of the labelled texts that calibrate it.
MAX_TRAINING = 20_000
_WORD = re.compile(r"[^\W\d_]+")
FIXED_VOTERS = (INSULTS, CONTEMPT, PROFANITY)
VOTERS = len(FIXED_VOTERS) + 2 + len(PRECISIONS)


def word_features(word: str) -> tuple[str, ...]:
    """A word and its stems of three to eight letters (marked by ``*``)."""
    return (word, *(f"{word[:k]}*" for k in STEMS if len(word) > k))


def text_features(words: Iterable[str], of_word: dict[str, tuple[str, ...]]) -> list[str]:
    """The words and stems of a text's distinct words; a stem that
    several of them share counts again, as ``<stem>2`` and ``<stem>4``."""
    counts = Counter(chain.from_iterable(map(of_word.__getitem__, words)))
    return _with_repeats(counts)


def _with_repeats(counts: dict[str, int]) -> list[str]:
    return [*counts, *(f"{f}{k}" for f, n in counts.items() if n > 1 for k in SHARED_BY if n >= k)]


def count_features(docs: DataFrame) -> DataFrame:
    """In how many texts of ``docs`` (``text``, ``toxic``) of either label
    each word and stem occurs, over all rows."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_word = Cached(word_features)
        for batch in batches:
            counts = (Counter(), Counter())
            for text, label in zip(texts(batch), batch.column("toxic").to_pylist()):
                counts[label].update(text_features(set(_WORD.findall(text.lower())), of_word))
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string())]
                + [pa.array([c[x] for x in names], pa.int64()) for c in counts],
                ["feature", "clean", "toxic"])

    counted = docs.select("text", "toxic").mapInArrow(per_batch, "feature string, clean long, toxic long")
    return counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def telling_features(docs: DataFrame, max_features: int = MAX_FEATURES) -> dict[str, float]:
    """Words and stems that labelled toxic texts hold far beyond chance, with
    the share of their texts that is toxic.

    A feature counts when its likelihood gain over the overall toxic share
    exceeds what the best of as many random features would reach.
    """
    totals = docs.agg(F.avg("toxic"), F.count("*")).first()
    if not totals[1] or not 0 < totals[0] < 1:
        return {}
    counts = write_and_reread(count_features(docs), "toxic-features")
    base, chance = totals[0], float(np.log(max(counts.count(), 2)) + 2)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = (F.col("toxic") * F.log(share / base)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0))
    found = (counts.where("toxic > 0").select("feature", share.alias("share"), gain.alias("gain"))
             .where((F.col("share") >= max(PRECISIONS[-1], 1.5 * base)) & (F.col("gain") > chance))
             .orderBy(F.desc("gain"), "feature").limit(max_features))
    return {r["feature"]: r["share"] for r in found.collect()}


def read_votes(docs: DataFrame, features: dict[str, float]) -> DataFrame:
    """Per row of ``docs``: ``votes`` (one bit a voter) and the numbers of the
    ``features`` that its whole text holds. Other columns stay."""
    first_mined = len(FIXED_VOTERS) + 2
    # Features of the fixed lists alone have no share and no mined vote.
    known = {f: (i, sum(1 << (first_mined + k) for k, least in enumerate(PRECISIONS)
                        if share >= least and not any(share >= p for p in PRECISIONS[:k])))
             for i, (f, share) in enumerate(features.items())}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def of_word(word: str) -> tuple[tuple[str, ...], int]:
        votes = sum((word in words) << bit for bit, words in enumerate(FIXED_VOTERS))
        return tuple(f for f in word_features(word) if any(x in shared.value for x in (f, f"{f}2", f"{f}4"))), votes

    keep = [c for c in docs.columns if c != "text"]

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = Cached(of_word)
        for batch in batches:
            all_votes, all_held = [], []
            for text in texts(batch):
                lower, votes, found = text.lower(), 0, Counter()
                for stems, fired in map(cache.__getitem__, set(_WORD.findall(lower))):
                    if stems:
                        found.update(stems)
                    votes |= fired
                held = []
                for feature in _with_repeats(found):
                    if feature in shared.value:
                        number, fired = shared.value[feature]
                        held.append(number)
                        votes |= fired
                if any(phrase in lower for phrase in THREATS):
                    votes |= 1 << len(FIXED_VOTERS)
                if votes and any(w in INSULTS or w in CONTEMPT for w in AT_SOMEONE.findall(lower)):
                    votes |= 2 << len(FIXED_VOTERS)
                all_votes.append(votes)
                all_held.append(sorted(held))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep]
                + [pa.array(all_votes, pa.int32()), pa.array(all_held, pa.list_(pa.int32()))],
                [*keep, "votes", "features"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.mapInArrow(per_batch, schema + "votes int, features array<int>")


@dataclass
class LabelModel:
    """How votes arise in toxic and clean texts.

    ``chances[y, j, a]`` is the chance that voter ``j`` fires in class ``y``
    when its parent voter's vote is ``a``. Parents form a tree that links the
    voters which agree most within a class; ``parents[j] < 0`` is a root.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance of toxicity for each row of a 0/1 vote table."""
        parent = np.where(self.parents >= 0, votes[:, self.parents], 0)
        joint = np.log([1 - self.prior, self.prior])[:, None]
        for y in (0, 1):
            p = self.chances[y][np.arange(votes.shape[1]), parent]
            joint = joint + np.eye(2)[y][:, None] * np.log(np.where(votes == 1, p, 1 - p)).sum(1)
        return sigmoid(joint[1] - joint[0])


def _parents(votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The tree of voters with the largest dependence within the classes."""
    m = votes.shape[1]
    gain = np.zeros((m, m))
    for y in (0, 1):
        w = weight[y] / max(weight.sum(), 1e-9)
        total = w.sum() + 1e-12
        on = (votes * w[:, None]).sum(0)
        both = votes.T @ (votes * w[:, None])
        for a, b, cell in ((1, 1, both), (1, 0, on[:, None] - both), (0, 1, on[None, :] - both),
                           (0, 0, total - on[:, None] - on[None, :] + both)):
            left = on if a else total - on
            right = on if b else total - on
            expected = left[:, None] * right[None, :] / total
            gain += np.where(cell > 1e-12, cell * np.log(np.maximum(cell, 1e-12) / np.maximum(expected, 1e-12)), 0)
    parents = np.full(m, -1)
    joined, best, via = {0}, gain[0].copy(), np.zeros(m, int)
    while len(joined) < m:
        best[list(joined)] = -np.inf
        new = int(best.argmax())
        parents[new] = via[new]
        joined.add(new)
        closer = gain[new] > best
        best[closer], via[closer] = gain[new][closer], new
    return parents


def fit_label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 40) -> LabelModel:
    """Expectation maximisation over distinct vote patterns.

    ``counts`` says how many texts share a pattern, ``known`` is their label
    (-1 without one); known labels stay fixed, the others are inferred.
    """
    q = np.where(known >= 0, known, np.where(votes.sum(1) > 0, 0.8, 0.02)).astype(float)
    model = None
    for _ in range(rounds):
        weight = np.stack([(1 - q) * counts, q * counts])
        parents = _parents(votes, weight)
        held = np.where(parents >= 0, votes[:, parents], 0)
        chances = np.empty((2, votes.shape[1], 2))
        for y in (0, 1):
            for a in (0, 1):
                w = weight[y][:, None] * (held == a)
                chances[y, :, a] = ((w * votes).sum(0) + 0.1 + 0.4 * y) / (w.sum(0) + 1 + y)
        prior = (weight[1].sum() + 1) / (weight.sum() + 2)
        model = LabelModel(float(prior), parents, np.clip(chances, 1e-4, 1 - 1e-4))
        new = np.where(known >= 0, known, model.posterior(votes))
        if np.abs(new - q).max() < 1e-4:
            break
        q = new
    return model


def vote_table(masks: np.ndarray) -> np.ndarray:
    return (masks[:, None] >> np.arange(VOTERS)) & 1


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, size: int,
               steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels over sparse 0/1 features."""
    w, b = np.zeros(size), -2.0
    m, v = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, steps + 1):
        miss = sigmoid(np.bincount(rows, w[columns], len(target)) + b) - target
        g = np.append(np.bincount(columns, miss[rows], size) + 0.05 * w, miss.sum()) / max(len(target), 1)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        step = 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, b


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """``doc_id`` and the probability ``score`` that each whole text is toxic.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) holds the rows to learn from;
    without any, the fixed voters alone decide. Word counts cover all
    labelled texts and vote counts all of ``docs``; only the classifier is
    fitted on a bounded sample, chosen by a hash of the id, and calibrated on
    another of the labelled texts alone. Null and empty
    texts hold no feature and get the lowest score; every row gets a score,
    repeated rows the same one.
    """
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .where("toxic in (0, 1)").dropDuplicates(["doc_id"]))
    known = bounded_broadcast(known)  # while there are few labels, the texts stay where they are
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    # The fixed lists are features too, so that the classifier can use them.
    features = dict.fromkeys(sorted(INSULTS | CONTEMPT | PROFANITY), 0.0) | telling_features(labelled)
    votes = write_and_reread(read_votes(docs.select("doc_id", "text"), features), "toxic-votes")
    with_label = votes.join(known, "doc_id", "left").withColumn("toxic", F.coalesce("toxic", F.lit(-1)))

    patterns = with_label.groupBy("votes", "toxic").count().toPandas()
    if patterns.empty:
        return votes.select("doc_id", F.lit(0.0).alias("score"))
    model = fit_label_model(vote_table(patterns["votes"].to_numpy()), patterns["count"].to_numpy(),
                            patterns["toxic"].to_numpy())

    sample = bounded_sample(with_label, "doc_id", max_training).toPandas()
    target = model.posterior(vote_table(sample["votes"].to_numpy()))
    held = sample["features"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(sample)), held)
    columns = np.concatenate([*sample["features"], np.empty(0, int)]).astype(int)
    weights, bias = fit_linear(rows, columns, target, len(features))
    judged = bounded_sample(with_label.where("toxic >= 0").select("doc_id", "features", "toxic"), "doc_id", max_training).toPandas()
    logit = np.array([weights[np.asarray(f, int)].sum() for f in judged["features"]]) + bias
    slope, offset = fit_calibration(logit, judged["toxic"].to_numpy().astype(float))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.array([shared.value[f].sum() if f else 0.0 for f in batch.column("features").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sigmoid(slope * (logits + bias) + offset))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return votes.select("doc_id", "features").mapInArrow(per_batch, f"doc_id {kind}, score double")


def held_out_third() -> Column:
    """Documents whose labels are never learnt from."""
    return fold("doc_id", 3) == 1


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document's toxicity; a third of the labels is held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out_third())
    return score_toxicity(docs, labels).select(
        "doc_id", held_out_third().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
