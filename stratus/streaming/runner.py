"""Running streams to completion and reading their outputs back.

Two sink patterns are used:

* file sinks (Parquet or JSON) in append mode, whose commit log makes every
  micro-batch land exactly once across restarts;
* a batch-keyed partials table written from ``foreachBatch``: every
  micro-batch writes its (partially aggregated) rows to
  ``<path>/batch_id=<id>``, overwriting that folder, so a replayed batch
  replaces itself instead of adding rows. Readers combine the partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stratus.session import scratch_dir


def stream_paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The output and checkpoint folders of a stream; those not given are new ones."""
    base = scratch_dir(spark, name) if output is None or checkpoint is None else None
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


def drain(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
          available_now: bool = True) -> None:
    """Start the stream with a checkpoint, process what is available, then stop."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err


def batch_partials(path: str, partial: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing ``partial(batch)`` to ``<path>/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a stream's output folder; an output that never received a batch reads as empty."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
