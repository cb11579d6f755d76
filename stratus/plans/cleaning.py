"""Repair and gap filling of numeric series.

Repair, per measure limit (temperature 350 K, pressure 1200 hPa, humidity
100 %): values at most the limit stay; values above it that are at least
1000 were written without their decimal point and are scaled back to three
integer digits; other values become missing. Empty and 'NaN' cells are
missing. Gaps are then filled per series in time order: a missing value
takes the mean of the nearest known values before and after it, or the
single nearest one at an edge.

Wide files are cleaned per file and city, using the latest line of every
datetime; the feed is cleaned per city and topic after removing
re-deliveries and keeping the last landed reading of each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import (MEASURE_LIMITS, NUMERIC_MEASURES, cell_number,
                                     measure_limit, repair_class, repair_magnitude)
from stratus.operators import fill
from stratus.plans.country_stats import pooled_country_month_stats
from stratus.plans.export import write_wide_files
from stratus.plans.readings import (FEED_SQL, SITE_GEOGRAPHY_SQL, WIDE_CELLS_SQL, clean_sql,
                                    load_countries, with_ctes)
from stratus.sources import tables
from stratus.sources.feed import distinct_messages, split_messages
from stratus.sources.wide import (file_base_name, file_headers, file_region, header_cities,
                                  measure_files, wide_cells)

SERIES_KEYS = ("file_name", "city")


def latest_numeric_cells(lines: DataFrame, measures=NUMERIC_MEASURES) -> DataFrame:
    """Cells of the latest line per file and datetime, with ``raw`` as a double."""
    return wide_cells(lines, measures, latest_only=True).withColumn("raw", cell_number("cell"))


def cell_count(lines: DataFrame, measures=NUMERIC_MEASURES) -> int:
    """About how many cells the files hold: the commas of their lines."""
    commas = F.length("line") - F.length(F.translate("line", ",", ""))
    return measure_files(lines, measures).agg(F.sum(commas)).first()[0] or 0


def repaired(cells: DataFrame, recheck: bool = False) -> DataFrame:
    return cells.withColumn("value", repair_magnitude("raw", measure_limit("measure"), recheck))


def cleaned_cells(lines: DataFrame, recheck: bool = False, measures=NUMERIC_MEASURES) -> DataFrame:
    """file_name, measure, ts, city, raw, repaired value and filled value."""
    r = repaired(latest_numeric_cells(lines, measures), recheck)
    return fill.fill_midpoint(r, SERIES_KEYS, "ts", "value", out="filled", rows=cell_count(lines, measures))


def clean_series(spark: SparkSession, data_dir: str, *, recheck: bool = False) -> DataFrame:
    """Repaired and gap-filled values of every numeric wide file, one row per file, datetime and city."""
    c = cleaned_cells(tables.series_lines(spark, data_dir), recheck)
    return c.select("file_name", F.col("ts").alias("datetime"), "city",
                    F.col("filled").alias("value"))


def write_clean_files(spark: SparkSession, data_dir: str, path: str, *,
                      recheck: bool = False) -> None:
    """Write every cleaned numeric file back as a wide CSV.

    Each file keeps its header: 'datetime', then its cities in header
    order; it has one line per datetime (the latest line of each) in
    ascending order, with cleaned values and empty cells where a series
    has no known value. Files land under
    ``<path>/region=<folder>/file=<measure>.csv/``. Description files are
    not cleaned and are left as they are.
    """
    lines = tables.series_lines(spark, data_dir)
    c = cleaned_cells(lines, recheck)
    cells = c.select(file_region().alias("region"), file_base_name().alias("file"),
                     F.col("ts").cast("string").alias("datetime"), "position",
                     F.col("filled").cast("string").alias("cell"))
    header = file_headers(measure_files(lines, NUMERIC_MEASURES)).select(
        file_region().alias("region"), file_base_name().alias("file"),
        header_cities().alias("cities"))
    write_wide_files(cells, header, path, ["region", "file"])


def clean_series_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_series, with rescaled values still above the limit made missing before filling."""
    return clean_series(spark, data_dir, recheck=True)


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's last known (unrepaired) reading carried forward per numeric file."""
    lines = tables.series_lines(spark, data_dir)
    f = fill.fill_forward(latest_numeric_cells(lines), SERIES_KEYS, "ts", "raw", out="value", rows=cell_count(lines))
    return f.select("file_name", F.col("ts").alias("datetime"), "city", "value")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's next known (unrepaired) reading carried backward per numeric file."""
    lines = tables.series_lines(spark, data_dir)
    f = fill.fill_backward(latest_numeric_cells(lines), SERIES_KEYS, "ts", "raw", out="value", rows=cell_count(lines))
    return f.select("file_name", F.col("ts").alias("datetime"), "city", "value")


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure and city: cells kept, rescaled, nulled, missing, filled and left unfilled."""
    c = cleaned_cells(tables.series_lines(spark, data_dir))
    cls = repair_class("raw", measure_limit("measure"))
    gap = F.col("value").isNull()
    return c.groupBy("measure", "city").agg(
        F.count(F.when(cls == "kept", 1)).alias("kept"),
        F.count(F.when(cls == "rescaled", 1)).alias("rescaled"),
        F.count(F.when(cls == "nulled", 1)).alias("nulled"),
        F.count(F.when(cls == "missing", 1)).alias("missing"),
        F.count(F.when(gap & F.col("filled").isNotNull(), 1)).alias("filled"),
        F.count(F.when(gap & F.col("filled").isNull(), 1)).alias("unfilled"))


def monthly_country_stats_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country statistics over the cleaned series instead of dropping bad readings."""
    c = cleaned_cells(tables.series_lines(spark, data_dir)) \
        .where(F.col("filled").isNotNull()) \
        .select("city", "measure", "ts", F.col("filled").alias("value"))
    countries, sites = load_countries(spark, data_dir)
    return pooled_country_month_stats(c, countries, sites, F.year("ts"), F.month("ts"))


def pressure_tendency(spark: SparkSession, data_dir: str, *, hours: int = 3,
                      steady_band: float = 1.0) -> DataFrame:
    """Three-hour pressure change on the cleaned series: rising, falling or steady."""
    c = cleaned_cells(tables.series_lines(spark, data_dir), measures=["pressure"]) \
        .where(F.col("filled").isNotNull()) \
        .select("file_name", "city", "ts", F.col("filled").alias("v"))
    earlier = c.select("file_name", "city",
                       (F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("ts"),
                       F.col("v").alias("v0"))
    j = c.join(earlier, ["file_name", "city", "ts"])
    change = F.col("v") - F.col("v0")
    tendency = (F.when(change > steady_band, "rising")
                .when(change < -steady_band, "falling").otherwise("steady"))
    return j.select("file_name", "city", "ts", change.alias("change"), tendency.alias("tendency"))


def latest_feed_cells(messages: DataFrame, topics=NUMERIC_MEASURES) -> DataFrame:
    """Per city, topic and datetime the cell of the message landed last (larger msg_id on ties).

    Re-deliveries (same topic, key and value text) count once.
    """
    m = distinct_messages(messages.where(F.col("topic").isin(list(topics))))
    m = split_messages(m)
    last = F.max_by(F.col("cell"), F.struct("landed_at", "msg_id"))
    return m.groupBy("city", "topic", "ts").agg(last.alias("cell"))


def clean_feed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired and gap-filled hourly series per city and topic, as delivered by the feed."""
    messages = tables.feed_messages(spark, data_dir)
    cells = latest_feed_cells(messages)
    r = cells.withColumn("value", repair_magnitude(cell_number("cell"), measure_limit("topic")))
    f = fill.fill_midpoint(r, ["city", "topic"], "ts", "value", rows=messages.count())
    return f.select("city", "topic", F.col("ts").alias("datetime"), "value")


__all__ = ["MEASURE_LIMITS", "clean_series", "clean_series_recheck", "fill_forward",
           "fill_backward", "repair_audit", "monthly_country_stats_cleaned",
           "pressure_tendency", "clean_feed_series"]


# Reference SQL (DuckDB) of clean_series.
CLEAN_SERIES_SQL = with_ctes(WIDE_CELLS_SQL, clean_sql()) + """
SELECT file_name, ts AS datetime, city, filled AS value FROM cleaned
"""

# Reference SQL (DuckDB) of clean_series_recheck.
CLEAN_SERIES_RECHECK_SQL = with_ctes(WIDE_CELLS_SQL, clean_sql(recheck=True)) + """
SELECT file_name, ts AS datetime, city, filled AS value FROM cleaned
"""

# Reference SQL (DuckDB) of fill_forward.
FILL_FORWARD_SQL = with_ctes(WIDE_CELLS_SQL, clean_sql()) + """
SELECT file_name, ts AS datetime, city,
       last_value(raw IGNORE NULLS) OVER (PARTITION BY file_name, city ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM rep
"""

# Reference SQL (DuckDB) of fill_backward.
FILL_BACKWARD_SQL = with_ctes(WIDE_CELLS_SQL, clean_sql()) + """
SELECT file_name, ts AS datetime, city,
       first_value(raw IGNORE NULLS) OVER (PARTITION BY file_name, city ORDER BY ts
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value
FROM rep
"""

# Reference SQL (DuckDB) of repair_audit.
REPAIR_AUDIT_SQL = with_ctes(WIDE_CELLS_SQL, clean_sql()) + """
SELECT measure, city,
       count(*) FILTER (WHERE raw <= lim) AS kept,
       count(*) FILTER (WHERE raw > lim AND raw >= 1000) AS rescaled,
       count(*) FILTER (WHERE raw > lim AND raw < 1000) AS nulled,
       count(*) FILTER (WHERE raw IS NULL) AS missing,
       count(*) FILTER (WHERE v IS NULL AND filled IS NOT NULL) AS filled,
       count(*) FILTER (WHERE v IS NULL AND filled IS NULL) AS unfilled
FROM cleaned GROUP BY ALL
"""

# Reference SQL (DuckDB) of monthly_country_stats_cleaned.
MONTHLY_COUNTRY_STATS_CLEANED_SQL = with_ctes(WIDE_CELLS_SQL, SITE_GEOGRAPHY_SQL, clean_sql()) + """
SELECT c.country, CAST(year(r.ts) AS VARCHAR) AS year, lpad(CAST(month(r.ts) AS VARCHAR), 2, '0') AS month,
       CASE r.measure WHEN 'temperature' THEN 'Temperature' WHEN 'humidity' THEN 'Humidity'
            ELSE 'Pressure' END AS measurementType,
       avg(r.filled) AS mean, stddev_pop(r.filled) AS stdDev, max(r.filled) AS max, min(r.filled) AS min
FROM cleaned r LEFT JOIN site_country c USING (city) WHERE r.filled IS NOT NULL
GROUP BY ALL
"""

# Reference SQL (DuckDB) of pressure_tendency.
PRESSURE_TENDENCY_SQL = with_ctes(WIDE_CELLS_SQL, clean_sql()) + """
SELECT a.file_name, a.city, a.ts, a.filled - b.filled AS change,
       CASE WHEN a.filled - b.filled > 1 THEN 'rising' WHEN a.filled - b.filled < -1 THEN 'falling'
            ELSE 'steady' END AS tendency
FROM cleaned a JOIN cleaned b
  ON a.file_name = b.file_name AND a.city = b.city AND b.ts = a.ts - INTERVAL 3 HOUR
WHERE a.measure = 'pressure' AND a.filled IS NOT NULL AND b.filled IS NOT NULL
"""

# Reference SQL (DuckDB) of clean_feed_series.
CLEAN_FEED_SERIES_SQL = with_ctes(FEED_SQL, """
fl AS (
  SELECT city, topic, ts, arg_max(cell, (landed_at, msg_id)) AS cell
  FROM feed_split WHERE topic IN ('temperature', 'humidity', 'pressure') GROUP BY ALL
),
fr AS (
  SELECT *, CASE WHEN x IS NULL THEN NULL WHEN x <= lim THEN x
                 WHEN x >= 1000 THEN x / pow(10, floor(log10(x)) + 1 - 3) END AS v
  FROM (SELECT *, CASE WHEN cell IN ('', 'NaN') THEN NULL ELSE TRY_CAST(cell AS DOUBLE) END AS x,
               CASE topic WHEN 'temperature' THEN 350 WHEN 'pressure' THEN 1200 ELSE 100 END AS lim FROM fl)
),
fn AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY city, topic ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    first_value(v IGNORE NULLS) OVER (PARTITION BY city, topic ORDER BY ts
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
  FROM fr
)""") + """
SELECT city, topic, ts AS datetime, coalesce(v, (p + n) / 2, p, n) AS value FROM fn
"""
