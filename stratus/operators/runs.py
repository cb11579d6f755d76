"""Runs of consecutive items (gaps and islands), and positions in an order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.session import scratch_dir


def day_runs(days: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Label each row with ``run``: rows of consecutive calendar days share a label.

    ``days`` must be unique on (keys, day). The label is the day number minus
    the row's rank within its keys, constant along a run of consecutive days.
    Day-level tables are bounded by the calendar, so the window per key is small.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    return days.withColumn("run", F.unix_date(F.col(day)) - F.row_number().over(w))


def chunked_index(df: DataFrame, keys: Sequence[str], order: str, chunk: Column,
                  out: str = "idx") -> DataFrame:
    """1-based position of each row within ``keys`` ordered by ``order``.

    Rows must be unique on (keys, order), and ``chunk`` must grow with
    ``order``. Ranks are taken inside each chunk and offset by the sizes of
    earlier chunks, which come from a small per-chunk count, so a long
    series is never sorted in one task.
    """
    c = df.withColumn("_chunk", chunk)
    local = c.withColumn("_local", F.row_number().over(
        Window.partitionBy(*keys, "_chunk").orderBy(order)))
    sizes = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, "_chunk"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_chunk", "_local", "_offset"))


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
           ties: Sequence[str | Column] = (), out: str = "rank") -> DataFrame:
    """1-based position of each row within ``keys``, ordered by ``order``, then ``ties``.

    Any number of rows may share a key: rows are dealt to tasks by ranges of
    (keys, order) and ranked there, and the counts of earlier ranges are
    added. Only rows equal in ``order`` must fit one task. The ranges are
    written to the shared folder first, so a repeated task finds the same ones.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    path = scratch_dir(spark, "ranked")
    dealt.write.parquet(path)
    rows = spark.read.schema(dealt.schema).parquet(path)
    local = rows.withColumn("_local", F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order, *ties)))
    sizes = rows.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(F.struct(*keys, "_range").alias("_at"), F.sum("_size").over(before).alias("_before")) \
        .where(F.col("_before").isNotNull())
    # Keys may be null; a struct of them compares as a whole, nulls included.
    at = F.struct(*keys, "_range").eqNullSafe(before["_at"])
    return local.join(before, at, "left") \
        .withColumn(out, F.col("_local") + F.coalesce("_before", F.lit(0))) \
        .drop("_range", "_local", "_at", "_before")
