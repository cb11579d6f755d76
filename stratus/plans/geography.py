"""City geography and zone offsets as queries over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.timefuncs import DEFAULT_OFFSET_AT
from stratus.operators.geo import site_geography as _site_geography
from stratus.operators.geo import zone_offsets
from stratus.plans.readings import SITE_GEOGRAPHY_SQL, with_ctes
from stratus.sources import tables


def site_geography(spark: SparkSession, data_dir: str, *,
                   offset_at: str | None = DEFAULT_OFFSET_AT) -> DataFrame:
    """Country, time zone and whole-hour UTC offset of every distinct city."""
    return _site_geography(tables.sites(spark, data_dir), tables.boundaries(spark, data_dir),
                           offset_at)


def utc_offsets(spark: SparkSession, data_dir: str, *,
                offset_at: str | None = DEFAULT_OFFSET_AT) -> DataFrame:
    """UTC offset in minutes and whole hours of every zone of the boundaries."""
    return zone_offsets(tables.boundaries(spark, data_dir), offset_at)


def check_city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities listed more than once, their row count and whether their coordinates agree."""
    s = tables.sites(spark, data_dir)
    g = s.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("latitude", "longitude").alias("_pairs"))
    return g.where(F.col("n_rows") > 1).select(
        "city", "n_rows", (F.col("_pairs") == 1).alias("agree"))


def load_city_dimension(spark: SparkSession, data_dir: str, report_path: str) -> DataFrame:
    """Write the duplicate report, then fail if any city has conflicting coordinates.

    Returns the deduplicated dimension when it is consistent.
    """
    report = check_city_dimension(spark, data_dir)
    report.coalesce(1).write.mode("errorifexists").parquet(report_path)
    written = spark.read.parquet(report_path)
    conflicts = written.where(~F.col("agree")).limit(1).collect()
    if conflicts:
        raise ValueError(f"city listed with conflicting coordinates: {conflicts[0]['city']}")
    s = tables.sites(spark, data_dir)
    return s.dropDuplicates(["city"])


# Reference SQL (DuckDB) of site_geography.
SITE_GEOGRAPHY_QUERY_SQL = with_ctes(SITE_GEOGRAPHY_SQL) + """
SELECT city, latitude, longitude, country, tz, offset_h FROM site_geo
"""

# Reference SQL (DuckDB) of utc_offsets.
UTC_OFFSETS_SQL = with_ctes(SITE_GEOGRAPHY_SQL) + """
SELECT tz, offset_min, offset_h FROM zone_offset
"""

# Reference SQL (DuckDB) of check_city_dimension.
CHECK_CITY_DIMENSION_SQL = """
SELECT city, count(*) AS n_rows, count(DISTINCT (latitude, longitude)) = 1 AS agree
FROM sites GROUP BY city HAVING count(*) > 1
"""
