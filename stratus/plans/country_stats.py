"""Monthly statistics of temperature, humidity and pressure per country.

Readings from the three numeric files are pooled per country (from the
city's coordinates), year, month and measure. The mean, the population
standard deviation, the maximum and the minimum come from one aggregation
with map-side partial aggregates, so a city or country holding a large
share of the readings does not slow one task down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.functions.cells import measure_label
from stratus.functions.timefuncs import DEFAULT_OFFSET_AT, shift_hours, two_digits
from stratus.operators.geo import attach_geography
from stratus.plans.readings import (SITE_GEOGRAPHY_SQL, TEMPERATURE_MAX, WIDE_CELLS_SQL,
                                    load_countries, load_geography, numeric_readings,
                                    with_ctes)
from stratus.sources import tables

STATS_COLUMNS = ("country", "year", "month", "measurementType", "mean", "stdDev", "max", "min")


def country_month_stats(readings: DataFrame, year: Column, month: Column) -> DataFrame:
    """Aggregate readings (country, measure, value) per country, year, month and measure."""
    grouped = readings.groupBy(
        "country", year.cast("string").alias("year"), two_digits(month).alias("month"),
        measure_label("measure").alias("measurementType"))
    return grouped.agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stdDev"),
        F.max("value").alias("max"),
        F.min("value").alias("min"))


def partial_moments(readings: DataFrame, *keys: str | Column) -> DataFrame:
    """Count, mean, centred sum of squares, minimum and maximum of each group's values."""
    n = F.count(F.lit(1))
    return readings.groupBy(*keys).agg(
        n.alias("_n"), F.avg("value").alias("_mean"), (F.var_pop("value") * n).alias("_m2"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))


def pooled_country_month_stats(readings: DataFrame, countries: DataFrame, sites: DataFrame,
                               year: Column, month: Column) -> DataFrame:
    """country_month_stats of readings (city, measure, ts, value) joined to their country.

    Readings are first reduced to one row per city, year, month and measure,
    combined map-side; only those rows meet the countries, and the partial
    moments are merged per country.
    """
    per_city = partial_moments(readings, "city", year.alias("_y"), month.alias("_mo"), "measure")
    return merge_moments(attach_geography(per_city, countries, sites))


# Usual readings. Squares are summed around them, so that they lose no digits.
USUAL = {"temperature": 285.0, "humidity": 65.0, "pressure": 1015.0}


def merge_moments(j: DataFrame) -> DataFrame:
    """Country statistics from partial moments, in one aggregation.

    ``j`` holds country, _y, _mo, measure and the partial count, mean,
    centred sum of squares, min and max of a group of readings (_n, _mean,
    _m2, _min, _max).
    """
    usual = F.coalesce(*(F.when(F.col("measure") == m, F.lit(v)) for m, v in USUAL.items()), F.lit(0.0))
    off = F.col("_mean") - usual
    g = j.groupBy("country", "_y", "_mo", "measure").agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_n") * off).alias("_s"), F.sum(F.col("_m2") + F.col("_n") * off * off).alias("_q"),
        F.max("_max").alias("max"), F.min("_min").alias("min"))
    off = F.col("_s") / F.col("_n")
    deviation = F.when(F.col("max") == F.col("min"), 0.0).otherwise(
        F.sqrt(F.greatest(F.col("_q") / F.col("_n") - off * off, F.lit(0.0))))
    return g.select("country", F.col("_y").cast("string").alias("year"),
                    two_digits(F.col("_mo")).alias("month"),
                    measure_label("measure").alias("measurementType"),
                    (usual + off).alias("mean"), deviation.alias("stdDev"), "max", "min")


def monthly_country_stats(spark: SparkSession, data_dir: str, *,
                          temperature_max: float = TEMPERATURE_MAX,
                          landed_until: Column | None = None) -> DataFrame:
    """Per country, year, month and measure: mean, population stddev, max and min.

    Each file's cells are bound by its own header; empty and 'NaN' cells are
    dropped and temperatures above ``temperature_max`` too. Cities without a
    country, or absent from the sites, form the null-country group. With
    ``landed_until``, lines that landed later don't count.
    """
    readings = numeric_readings(tables.series_lines(spark, data_dir),
                                temperature_max=temperature_max)
    if landed_until is not None:
        readings = readings.where(F.col("landed_at") <= landed_until)
    countries, sites = load_countries(spark, data_dir)
    return pooled_country_month_stats(readings.select("city", "measure", "ts", "value"), countries, sites,
                                      F.year("ts"), F.month("ts"))


def shifted_together(ts: str) -> Column:
    """A time that stands for ``ts`` when whole hours, less than a day, are added and the month is taken.

    It is the hour of ``ts`` within a day of a month's edge, else the middle of the month.
    """
    day = F.make_dt_interval(F.lit(1))
    month = F.date_trunc("month", F.col(ts))
    inside = (F.date_trunc("month", F.col(ts) - day) == month) & (F.date_trunc("month", F.col(ts) + day) == month)
    at = F.when(inside, month + F.make_dt_interval(F.lit(14))).otherwise(F.date_trunc("hour", F.col(ts)))
    return at.cast("timestamp_ntz")


def monthly_country_stats_local(spark: SparkSession, data_dir: str, *,
                                offset_at: str | None = DEFAULT_OFFSET_AT,
                                temperature_max: float = TEMPERATURE_MAX) -> DataFrame:
    """As monthly_country_stats, grouped by each city's local year and month.

    Local time is the recorded time shifted by the city's zone offset at
    ``offset_at`` in whole hours; cities without a zone are dropped.

    Readings are first reduced to partial moments per city, measure and month.
    Only hours within a day of a month's edge, which the shift may move into
    another month, are kept apart. So the join sees few rows per city and month
    instead of every reading, and the moments are merged per country and local month.
    """
    readings = numeric_readings(tables.series_lines(spark, data_dir),
                                temperature_max=temperature_max)
    geo, sites = load_geography(spark, data_dir, offset_at)
    offsets = geo.select("city", "country", "offset_h")
    per_city = partial_moments(readings, "city", "measure", shifted_together("ts").alias("ts"))
    j = (attach_geography(per_city, offsets, sites, how="inner")
         .where(F.col("offset_h").isNotNull())
         .withColumn("local_ts", shift_hours("ts", F.col("offset_h"))))
    return merge_moments(j.select("country", F.year("local_ts").alias("_y"),
                                  F.month("local_ts").alias("_mo"), "measure",
                                  "_n", "_mean", "_m2", "_min", "_max"))


def report_order(df: DataFrame) -> list[Column]:
    """Temperature, Humidity, Pressure; then country (null first), year, month."""
    rank = F.when(F.col("measurementType") == "Temperature", 0) \
        .when(F.col("measurementType") == "Humidity", 1).otherwise(2)
    return [rank, F.col("country").asc_nulls_first(), F.col("year"), F.col("month")]


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the monthly country statistics in report order."""
    stats = monthly_country_stats(spark, data_dir)
    top = stats.orderBy(*report_order(stats)).limit(n)
    # The window sees only the n rows kept by the limit.
    w = Window.orderBy(*report_order(top))
    return top.select(F.row_number().over(w).alias("row_no"), *STATS_COLUMNS)


# Reference SQL (DuckDB) of monthly_country_stats.
MONTHLY_COUNTRY_STATS_SQL = with_ctes(WIDE_CELLS_SQL, SITE_GEOGRAPHY_SQL) + """
SELECT c.country, CAST(year(r.ts) AS VARCHAR) AS year,
       lpad(CAST(month(r.ts) AS VARCHAR), 2, '0') AS month,
       CASE r.measure WHEN 'temperature' THEN 'Temperature' WHEN 'humidity' THEN 'Humidity'
            ELSE 'Pressure' END AS measurementType,
       avg(r.value) AS mean, stddev_pop(r.value) AS stdDev, max(r.value) AS max, min(r.value) AS min
FROM readings r LEFT JOIN site_country c USING (city)
GROUP BY ALL
"""

# Reference SQL (DuckDB) of monthly_country_stats_local.
MONTHLY_COUNTRY_STATS_LOCAL_SQL = with_ctes(WIDE_CELLS_SQL, SITE_GEOGRAPHY_SQL, """
loc AS (
  SELECT g.country, r.measure, r.value, r.ts + to_hours(g.offset_h) AS lt
  FROM readings r JOIN site_geo g USING (city) WHERE g.offset_h IS NOT NULL
)""") + """
SELECT country, CAST(year(lt) AS VARCHAR) AS year, lpad(CAST(month(lt) AS VARCHAR), 2, '0') AS month,
       CASE measure WHEN 'temperature' THEN 'Temperature' WHEN 'humidity' THEN 'Humidity'
            ELSE 'Pressure' END AS measurementType,
       avg(value) AS mean, stddev_pop(value) AS stdDev, max(value) AS max, min(value) AS min
FROM loc GROUP BY ALL
"""

# Reference SQL (DuckDB) of first_rows with n = 10.
FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CASE measurementType WHEN 'Temperature' THEN 0
         WHEN 'Humidity' THEN 1 ELSE 2 END, country NULLS FIRST, year, month) AS INTEGER) AS row_no, *
FROM (""" + MONTHLY_COUNTRY_STATS_SQL + """)
QUALIFY row_no <= 10
"""
