"""Corpus tables and helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import scratch_dir

# Words kept in a worker's cache of word properties before it starts anew.
CACHE_WORDS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage: later jobs reread the files, and a lost executor
    costs no recomputation. Neither the schema nor the rows change.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``: the same
    rows in every run, whatever the partitioning."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)


class Cached(dict):
    """A dictionary that computes missing values and forgets all when full."""

    def __init__(self, compute, size: int = CACHE_WORDS):
        super().__init__()
        self._compute, self._size = compute, size

    def __missing__(self, key):
        if len(self) >= self._size:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a worker
    derives from whole texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of a batch; a null text counts as empty."""
    return (t or "" for t in batch.column(column).to_pylist())


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def fit_calibration(logit: np.ndarray, label: np.ndarray, weight: np.ndarray | float = 1.0,
                    steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve from raw scores to labels.

    Newton steps on a lightly regularised loss, in which each row counts
    ``weight`` times; with labels of one class only, the scores stay as they
    are.
    """
    if len(label) == 0 or label.min() == label.max():
        return 1.0, 0.0
    scale = max(float(np.abs(logit).max()), 1e-9)
    x = np.stack([logit / scale, np.ones(len(logit))], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - label)) + 1e-2 * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1])
