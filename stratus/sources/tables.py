"""Readers of the landed tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITES = "sites"
BOUNDARIES = "boundaries"
SERIES_LINES = "series_lines"
FEED_MESSAGES = "feed_messages"
CITYATT_MESSAGES = "cityatt_messages"

SCHEMAS = {
    SITES: "city string, latitude double, longitude double",
    BOUNDARIES: "region string, kind string, edge_no int, "
                "x1 double, y1 double, x2 double, y2 double",
    SERIES_LINES: "line_id bigint, file_name string, topic string, line_no int, "
                  "line string, landed_at timestamp",
    FEED_MESSAGES: "msg_id bigint, topic string, msg_key string, value string, "
                   "landed_at timestamp",
    CITYATT_MESSAGES: "msg_id bigint, topic string, msg_key string, value string, "
                      "landed_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Fact tables whose rows are cut into many cells or messages per task.
SPREAD_TABLES = (SERIES_LINES, FEED_MESSAGES)
# Session setting: number of partitions to spread fact tables over after the
# scan. Unset, tables keep the splits of their files, as large tables should.
SCAN_PARTITIONS = "stratus.scan.partitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; the declared schema avoids footer inference."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    spread = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(spread)) if spread and name in SPREAD_TABLES else df


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SITES)


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOUNDARIES)


def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_LINES)


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_MESSAGES)
