"""Wide CSV files and the city file, read from storage into the landed tables.

The queries run over two landed tables: ``series_lines`` (one row per line
of a wide hourly file) and ``sites`` (the city dimension). Files kept as
plain CSV, such as ``temperature.csv`` or ``city_attributes.csv``, are
turned into those tables here, so every query can run on them.

Lines are read with the text source, which splits large files. A line's
number within its file is found without gathering the file in one task:
every split of a file is a block starting at a byte offset, rows of one
block are read in order, and the number of lines in earlier blocks (a
small per-block count) gives the offset of each block's first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.functions.cells import DESCRIPTION_MEASURE, DESCRIPTION_TOPIC
from stratus.sources.tables import SCHEMAS, SERIES_LINES, SITES, table_path
from stratus.sources.wide import file_measure

CITY_FILE_SCHEMA = SCHEMAS[SITES]


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """file_name (full path), line_no (from 1), line and landed_at of every line of the files.

    ``landed_at`` is the file's modification time. ``line_id`` is unique
    over all lines read.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"))
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = (F.col("_before") + F.col("line_id") - F.col("_first") + F.lit(1)).cast("int")
    return raw.join(offsets, ["file_name", "_block"]).select(
        "line_id", "file_name", line_no.alias("line_no"), "line", "landed_at")


def measure_topic(file_name: str = "file_name"):
    """The topic a wide file's lines travel on: its measure, descriptions on 'weatherforecast'."""
    m = file_measure(file_name)
    return F.when(m == F.lit(DESCRIPTION_MEASURE), F.lit(DESCRIPTION_TOPIC)).otherwise(m)


def read_wide_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Wide hourly CSV files (``<folder>/<measure>.csv``) as ``series_lines`` rows."""
    lines = read_text_lines(spark, path)
    return lines.select("line_id", "file_name", measure_topic().alias("topic"), "line_no",
                        "line", "landed_at")


def read_city_csv(spark: SparkSession, path: str) -> DataFrame:
    """The city file ``City,Latitude,Longitude`` (with header) as ``sites`` rows."""
    return spark.read.schema(CITY_FILE_SCHEMA).option("header", True).csv(path)


def land_tables(spark: SparkSession, data_dir: str, *, wide_files: str | list[str] | None = None,
                city_file: str | None = None, mode: str = "errorifexists") -> None:
    """Write CSV inputs as the landed Parquet tables under ``data_dir``.

    ``wide_files`` become ``series_lines`` and ``city_file`` becomes
    ``sites``; the boundaries table is supplied separately.
    """
    if wide_files is not None:
        read_wide_csv(spark, wide_files).write.mode(mode).parquet(table_path(data_dir, SERIES_LINES))
    if city_file is not None:
        read_city_csv(spark, city_file).write.mode(mode).parquet(table_path(data_dir, SITES))
