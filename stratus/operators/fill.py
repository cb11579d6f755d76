"""Gap filling along ordered series, in chunks.

A series is the rows sharing ``keys``, ordered by ``order``. Carrying the
last known value forward (or the next one backward) is a running window,
but a window over a whole series would sort one hot series in one task.
The series is therefore cut into chunks (by default calendar months of the
order column): the windows run inside each chunk, and a per-chunk summary,
one row per key and chunk, carries the edge values from chunk to chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Rows that one task sorts. Its windows hold them at the same time, at 200 MB or so.
ROWS_PER_TASK = 400_000


def month_chunk(order: str) -> Column:
    return F.date_trunc("month", F.col(order))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: str, value: str,
                    prev: str | None = "prev_known", nxt: str | None = "next_known",
                    chunk: Column | None = None, rows: int | None = None) -> DataFrame:
    """Add the nearest known value at or before (``prev``) and at or after (``nxt``) each row.

    One shuffle on (keys, chunk) feeds three windows in the same tasks: the
    running last known value in both directions and the chunk's edge
    values. The per-chunk edges (one row per key and chunk) are read off
    that same windowed frame, carried across chunks by a window over keys,
    and joined back; since both branches share one exchange, the input is
    computed and shuffled once.

    The rows are spread over all shuffle partitions, and over more where there
    are many rows, so that a task sorts no more of a larger input. Left to
    itself, adaptive execution merges partitions by their compressed size, in
    which repeated names hardly count, and one task then sorts many times that
    size. ``rows`` tells about how many rows ``df`` has; without it they are
    counted, which computes ``df`` once more.
    """
    c = "_chunk"
    rows = df.count() if rows is None else rows
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    out = df.withColumn(c, chunk if chunk is not None else month_chunk(order)).repartition(tasks, *keys, c)
    part = Window.partitionBy(*keys, c)
    frame = (Window.unboundedPreceding, Window.currentRow)
    up = part.orderBy(F.col(order).asc()).rowsBetween(*frame)
    down = part.orderBy(F.col(order).desc()).rowsBetween(*frame)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    local = out.select(
        "*",
        F.last(value, ignorenulls=True).over(up).alias("_p_in"),
        F.last(value, ignorenulls=True).over(down).alias("_n_in"),
        F.max(known).over(part).alias("_last"),
        F.min(known).over(part).alias("_first"))
    edges = local.groupBy(*keys, c).agg(F.first(F.col("_last.v")).alias("_last_v"),
                                        F.first(F.col("_first.v")).alias("_first_v"))
    across = Window.partitionBy(*keys).orderBy(c)
    carried = edges.select(
        *keys, c,
        F.last("_last_v", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)).alias("_p_carry"),
        F.first("_first_v", ignorenulls=True).over(
            across.rowsBetween(1, Window.unboundedFollowing)).alias("_n_carry"))
    joined = local.join(carried, [*keys, c], "left")
    extra = []
    if prev:
        extra.append(F.coalesce("_p_in", "_p_carry").alias(prev))
    if nxt:
        extra.append(F.coalesce("_n_in", "_n_carry").alias(nxt))
    return joined.select(*df.columns, *extra)


def fill_forward(df: DataFrame, keys: Sequence[str], order: str, value: str,
                 out: str | None = None, rows: int | None = None) -> DataFrame:
    """Missing values take the nearest earlier known value; leading gaps stay null."""
    out = out or value
    r = with_neighbours(df, keys, order, value, prev="_prev", nxt=None, rows=rows)
    return r.withColumn(out, F.col("_prev")).drop("_prev")


def fill_backward(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  out: str | None = None, rows: int | None = None) -> DataFrame:
    """Missing values take the nearest later known value; trailing gaps stay null."""
    out = out or value
    r = with_neighbours(df, keys, order, value, prev=None, nxt="_next", rows=rows)
    return r.withColumn(out, F.col("_next")).drop("_next")


def fill_midpoint(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  out: str | None = None, rows: int | None = None) -> DataFrame:
    """Missing values take the mean of the nearest known values before and after.

    At either edge the single nearest known value is used; a series with no
    known value stays null. Known values are kept.
    """
    out = out or value
    r = with_neighbours(df, keys, order, value, prev="_prev", nxt="_next", rows=rows)
    mid = F.coalesce(F.col(value), (F.col("_prev") + F.col("_next")) / F.lit(2.0),
                     F.col("_prev"), F.col("_next"))
    return r.withColumn(out, mid).drop("_prev", "_next")
