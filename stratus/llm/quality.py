"""Quality scores from trusted positives and unlabelled text.

A linear classifier over the style of a text (how its words are cased,
punctuated, repeated) is fitted by non-negative positive-unlabelled
learning: texts known to be good stand against the unlabelled corpus, and the
share of good texts in that corpus is estimated from the data. Where some
texts are known to be bad, they only calibrate the score to a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import (Cached, bounded_sample, fit_calibration, fold, read_corpus_table,
                                sigmoid, slices, texts)

SHAPES = 256
EXTRA = 8
FEATURES = SHAPES + EXTRA
# Bounds of the training sample: trusted texts, and texts of the corpus.
MAX_TRUSTED = 10_000
MAX_UNLABELLED = 10_000
# Vectors that are standardised at once, so that no second copy of the sample is held.
BLOCK = 1_000

_RUNS = ((re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "9"))


def word_shape(word: str) -> int:
    """The number of a word's shape: runs of letters and digits collapse."""
    for pattern, mark in _RUNS:
        word = pattern.sub(mark, word)
    return zlib.crc32(word.encode("utf-8", "replace")) % SHAPES


def style_vector(text: str, shapes: dict[str, int]) -> np.ndarray:
    """Shares of word shapes, repetition and word lengths of one whole text.

    An empty text gives a vector of zeros with only the emptiness mark set.
    """
    out = np.zeros(FEATURES, dtype=np.float32)
    words = text.split()
    n = len(words)
    if n == 0:
        out[SHAPES] = 1.0
        return out
    counts = np.bincount(np.fromiter(map(shapes.__getitem__, words), np.int64, n), minlength=SHAPES)
    out[:SHAPES] = np.sqrt(counts / n)
    again = sum(map(eq, words, words[1:]))
    out[SHAPES + 1] = np.sqrt(again / n)
    out[SHAPES + 2] = len(set(words)) / n
    out[SHAPES + 3] = min(len(text) / n, 40.0) / 40.0
    out[SHAPES + 4] = np.log1p(n) / 12.0
    lines = text.split("\n")
    out[SHAPES + 5] = len(set(lines)) / len(lines)
    out[SHAPES + 6] = sum(map(str.isupper, words)) / n
    out[SHAPES + 7] = again > 0.15 * n
    return out


@dataclass
class QualityModel:
    """A linear score over style vectors, calibrated to a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    prior: float = 0.5

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        blocks = (vectors[at:at + BLOCK] for at in range(0, max(len(vectors), 1), BLOCK))
        return np.concatenate([((b - self.mean) / self.scale) @ self.weights + self.bias for b in blocks])

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.logits(vectors) + self.offset)


def _minimise(gradient, size: int, steps: int) -> np.ndarray:
    """Full-batch Adam from zero."""
    w, m, v = (np.zeros(size, np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        g = gradient(w)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        w = w - np.float32(0.05) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def reaching(scores: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many scores are at least as high as each cut."""
    return len(scores) - np.searchsorted(np.sort(scores), cuts)


def estimate_prior(trusted: np.ndarray, corpus_reaching: Callable[[np.ndarray], np.ndarray]) -> float:
    """The largest share of trusted-like texts that the corpus can hold.

    For any set of scores, the corpus holds at least ``prior`` times what the
    trusted texts hold there; the tightest such set bounds the prior.
    ``corpus_reaching`` counts the texts of the corpus that reach each cut.
    """
    cuts = np.quantile(trusted, np.linspace(0.01, 0.9, 60))
    total, *above = corpus_reaching(np.append(-np.inf, cuts))
    share_p, share_u = reaching(trusted, cuts) / len(trusted), np.array(above) / total
    slack = 1 / np.sqrt(len(trusted)) + 1 / np.sqrt(total)
    return float(np.clip(((share_u + slack) / np.maximum(share_p, 1e-9)).min(), 0.05, 0.95))


def fit_quality(trusted: np.ndarray, unlabelled: np.ndarray,
                corpus_reaching: Callable[[QualityModel, np.ndarray], np.ndarray], steps: int = 200) -> QualityModel:
    """Fit a linear score by minimising the non-negative unbiased risk.

    The risk is ``prior * loss(trusted as good) + max(0, loss(unlabelled as
    bad) - prior * loss(trusted as bad))``; while the second term is
    negative, the step undoes it instead, so that the model cannot profit
    from overfitting the trusted texts. ``corpus_reaching`` counts, over the
    whole corpus, the texts whose score under a model reaches each cut; the
    prior comes from it. Without trusted or unlabelled texts the score is a
    constant half.
    """
    if len(trusted) == 0 or len(unlabelled) == 0:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    mean, scale = unlabelled.mean(0, dtype=np.float64), unlabelled.std(0, dtype=np.float64) + 0.02

    def add_one(x):
        out = np.ones((len(x), FEATURES + 1), np.float32)
        for at in range(0, len(x), BLOCK):
            out[at:at + BLOCK, :-1] = (x[at:at + BLOCK] - mean) / scale
        return out

    good, web = add_one(trusted), add_one(unlabelled)
    decay = np.append(np.full(FEATURES, 1e-3), 0.0).astype(np.float32)

    def apart(w):
        return (-(good.T @ sigmoid(-(good @ w))) / len(good) + web.T @ sigmoid(web @ w) / len(web)
                + decay * w)

    first = _minimise(apart, FEATURES + 1, steps // 3)
    apart_model = QualityModel(mean, scale, first[:-1], float(first[-1]))
    prior = estimate_prior(apart_model.logits(trusted), lambda cuts: corpus_reaching(apart_model, cuts))

    def risk_gradient(w):
        on_good, on_web = good @ w, web @ w
        as_good = -(good.T @ sigmoid(-on_good)) / len(good)
        as_bad = good.T @ sigmoid(on_good) / len(good)
        web_bad = web.T @ sigmoid(on_web) / len(web)
        rest = np.logaddexp(0, on_web).mean() - prior * np.logaddexp(0, on_good).mean()
        if rest < 0:
            return prior * as_bad - web_bad + decay * w
        return prior * as_good + web_bad - prior * as_bad + decay * w

    w = _minimise(risk_gradient, FEATURES + 1, steps)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior=prior)


def _vectors(docs: DataFrame, *keep: str) -> tuple[pa.Table, np.ndarray]:
    """Kept columns and style vectors of a bounded number of documents."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Cached(word_shape)
        for batch in slices(batches):
            rows = [style_vector(t, shapes).tobytes() for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keep] + [pa.array(rows, pa.binary())], [*keep, "vector"])

    schema = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keep) + ", vector binary"
    found = docs.select(*keep, "text").mapInArrow(per_batch, schema).toArrow()
    vectors, at = np.empty((found.num_rows, FEATURES), np.float32), 0
    for chunk in found["vector"].iterchunks():
        vectors[at:at + len(chunk)] = np.frombuffer(b"".join(chunk.to_pylist()), np.float32).reshape(-1, FEATURES)
        at += len(chunk)
    return found.select(list(keep)), vectors


def count_reaching(docs: DataFrame, model: QualityModel, cuts: np.ndarray) -> np.ndarray:
    """How many of all ``docs`` have a raw score of at least each cut."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, found = Cached(word_shape), np.zeros(len(cuts), np.int64)
        for batch in slices(batches):
            found += reaching(shared.value.logits(np.stack([style_vector(t, shapes) for t in texts(batch)])), cuts)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int32()), pa.array(found)], ["cut", "n"])

    counted = docs.select("text").mapInArrow(per_batch, "cut int, n long").groupBy("cut").agg(F.sum("n").alias("n"))
    return np.array([r["n"] for r in sorted(counted.collect())])


def train_quality_model(docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED,
                        max_unlabelled: int = MAX_UNLABELLED) -> QualityModel:
    """Learn the score from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Trusted texts are those labelled 1; the unlabelled side is a sample of
    all of ``docs``. Both are bounded, chosen by a hash of the id; the share
    of good texts is estimated over all of ``docs``. Labels of 0, as far as
    given, only serve to calibrate the score, where each class weighs as much
    as all its labels, sampled or not.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    good = bounded_sample(known.where("quality = 1"), "doc_id", max_trusted)
    bad = bounded_sample(known.where("quality = 0"), "doc_id", max_trusted)
    web = bounded_sample(docs.where("doc_id is not null").select("doc_id", F.lit(-1).alias("quality")),
                         "doc_id", max_unlabelled)
    chosen = good.unionByName(bad).unionByName(web)  # at most three times the bound
    found, vectors = _vectors(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality")
    kind = found["quality"].to_numpy()
    model = fit_quality(vectors[kind == 1], vectors[kind == -1], lambda *of: count_reaching(docs, *of))
    labelled = kind >= 0
    if (kind == 0).any():
        weights = {r["quality"]: max(r["count"] / max_trusted, 1.0) for r in known.groupBy("quality").count().collect()}
        model.slope, model.offset = fit_calibration(model.logits(vectors[labelled]), kind[labelled].astype(float),
                                                    np.array([weights[k] for k in kind[labelled]]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability ``score`` that a text is good.

    Every whole text is scored; a null text counts as empty, repeated rows
    are scored each, other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Cached(word_shape)
        for batch in slices(batches):
            vectors = np.stack([style_vector(t, shapes) for t in texts(batch)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(vectors))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_batch, f"doc_id {kind}, score double")


def held_out_fifth() -> Column:
    """Documents whose labels are never learnt from."""
    return fold("doc_id", 5) == 0


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out_fifth())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out_fifth().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns.

    The text is scored and judged in one pass, without a join on ids, so
    repeated or null ids do no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Cached(word_shape)
        for batch in slices(batches):
            vectors = np.stack([style_vector(t, shapes) for t in texts(batch)])
            yield batch.filter(pa.array(shared.value.scores(vectors) >= threshold))

    return docs.mapInArrow(per_batch, docs.schema)
