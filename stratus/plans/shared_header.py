"""Binding every numeric file of a region by its humidity.csv header.

The original batch job read the humidity file's header once and applied it,
by position, to the temperature, humidity and pressure files of the same
region. Where a region's files list their cities in different orders this
mislabels readings; these queries reproduce that binding on purpose, for
comparison with the per-file binding used everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import NUMERIC_MEASURES, cell_number
from stratus.plans.country_stats import pooled_country_month_stats
from stratus.plans.readings import (SITE_GEOGRAPHY_SQL, TEMPERATURE_MAX, load_countries,
                                    with_ctes)
from stratus.sources import tables
from stratus.sources.wide import (data_lines, explode_cells, file_headers, file_measure,
                                  file_region, measure_files)


def shared_header_cells(lines: DataFrame) -> DataFrame:
    """file_name, line_no, measure, ts, city, cell with cells named by the region's humidity header.

    Lines equal to their own file's header are dropped; cells beyond the
    humidity header's length are ignored; regions without humidity.csv give
    no rows (their lines meet no header, and a missing header yields no
    cells). The humidity headers are joined to the lines with a left join so
    that the lines stay on the streaming side.
    """
    picked = measure_files(lines, NUMERIC_MEASURES).select("file_name", "line_id", "line_no",
                                                           "landed_at", "line")
    headers = file_headers(picked)
    humidity = headers.where(file_measure() == "humidity") \
        .select(file_region().alias("region"), F.col("header").alias("_hum"))
    data = data_lines(picked, headers).withColumn("region", file_region()) \
        .withColumn("measure", file_measure()) \
        .join(humidity, "region", "left").withColumnsRenamed({"header": "own_header", "_hum": "header"})
    return explode_cells(data, ("file_name", "line_no", "measure"), own_header="own_header")


def scan_shared_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data line and non-empty cell, named by the region's humidity header."""
    c = shared_header_cells(tables.series_lines(spark, data_dir)).where(F.col("cell") != "")
    return c.select("file_name", "line_no", "city", cell_number("cell").alias("value"))


def monthly_country_stats_shared_header(spark: SparkSession, data_dir: str, *,
                                        temperature_max: float = TEMPERATURE_MAX) -> DataFrame:
    """Monthly country statistics with the humidity header applied to all three measure files."""
    c = shared_header_cells(tables.series_lines(spark, data_dir)) \
        .withColumn("value", cell_number("cell")).where(F.col("value").isNotNull()) \
        .where((F.col("measure") != "temperature") | (F.col("value") <= temperature_max))
    countries, sites = load_countries(spark, data_dir)
    return pooled_country_month_stats(c.select("city", "measure", "ts", "value"), countries, sites,
                                      F.year("ts"), F.month("ts"))


# Reference SQL (DuckDB): cells named by the region's humidity header.
_SHARED_SQL = r"""
sh_hdr AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM series_lines GROUP BY file_name
),
sh_hum AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS region, string_split(header, ',') AS names
  FROM sh_hdr WHERE regexp_extract(file_name, '([^/]*)\.csv$', 1) = 'humidity'
),
sh_lines AS (
  SELECT l.file_name, l.line_no, regexp_extract(l.file_name, '([^/]*)\.csv$', 1) AS measure,
         m.names, string_split(l.line, ',') AS cells
  FROM series_lines l JOIN sh_hdr h USING (file_name)
  JOIN sh_hum m ON m.region = regexp_extract(l.file_name, '^(.*)/[^/]*$', 1)
  WHERE l.line <> h.header AND regexp_extract(l.file_name, '([^/]*)\.csv$', 1) IN ('temperature', 'humidity', 'pressure')
),
sh_cells AS (
  SELECT file_name, line_no, measure, CAST(strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
         names[pos + 1] AS city, coalesce(cells[pos + 1], '') AS cell
  FROM (SELECT *, unnest(range(1, len(names))) AS pos FROM sh_lines)
)"""

# Reference SQL (DuckDB) of scan_shared_header.
SCAN_SHARED_HEADER_SQL = with_ctes(_SHARED_SQL) + """
SELECT file_name, line_no, city, CASE WHEN cell = 'NaN' THEN NULL ELSE CAST(cell AS DOUBLE) END AS value
FROM sh_cells WHERE cell <> ''
"""

# Reference SQL (DuckDB) of monthly_country_stats_shared_header.
MONTHLY_COUNTRY_STATS_SHARED_HEADER_SQL = with_ctes(_SHARED_SQL, SITE_GEOGRAPHY_SQL) + """
SELECT c.country, CAST(year(r.ts) AS VARCHAR) AS year, lpad(CAST(month(r.ts) AS VARCHAR), 2, '0') AS month,
       CASE r.measure WHEN 'temperature' THEN 'Temperature' WHEN 'humidity' THEN 'Humidity'
            ELSE 'Pressure' END AS measurementType,
       avg(r.value) AS mean, stddev_pop(r.value) AS stdDev, max(r.value) AS max, min(r.value) AS min
FROM (SELECT *, CAST(cell AS DOUBLE) AS value FROM sh_cells WHERE cell NOT IN ('', 'NaN')) r
LEFT JOIN site_country c USING (city)
WHERE r.measure <> 'temperature' OR r.value <= 350
GROUP BY ALL
"""
