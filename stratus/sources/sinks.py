"""Writers for results: JSON lines, wide CSV and documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_json_result(df: DataFrame, path: str, single_file: bool = True,
                      sort_by: Sequence[Column | str] | None = None) -> None:
    """Write a result as JSON lines; fails when ``path`` already exists.

    ``single_file`` gathers the rows into one part file, which suits
    aggregated results; large outputs should keep their partitioning.
    ``sort_by`` writes the rows in that order (a range-partitioned sort;
    gathering the sorted partitions into one file keeps their order).
    Null fields are written as nulls so that documents keep every column.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out = out.coalesce(1) if single_file else out
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_result(spark, path: str, schema) -> DataFrame:
    """Read JSON-lines results back with a declared schema."""
    return spark.read.schema(schema).json(path)
