"""Clear-sky days, months and springs per city.

A description reading is clear when its cell is exactly 'sky is clear' and
its hour is 7 to 20. A city's date with at least 10 clear readings is a
clear day, a month with at least 15 clear days is a clear month, and a year
whose March, April and May are all clear puts the city in the result.
Repeated lines count again. Each level is a grouped count with map-side
partial aggregation, filtered before the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.functions.cells import CLEAR_LABEL
from stratus.functions.timefuncs import DEFAULT_OFFSET_AT, shift_hours
from stratus.operators.geo import attach_geography
from stratus.plans.readings import (SITE_GEOGRAPHY_SQL, WIDE_CELLS_SQL, clear_flags,
                                    load_countries, load_geography, with_ctes)
from stratus.sources import tables

MIN_CLEAR_HOURS = 10
MIN_CLEAR_DAYS = 15
SPRING_MONTHS = (3, 4, 5)


def day_clear_hours(flags: DataFrame, ts: str = "ts",
                    min_hours: int = MIN_CLEAR_HOURS) -> DataFrame:
    """city, day, readings, clear_hours, clear_day from flagged readings."""
    return (flags.groupBy("city", F.to_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("clear").cast("bigint").alias("clear_hours"))
            .withColumn("clear_day", F.col("clear_hours") >= F.lit(min_hours)))


def month_clear_days(days: DataFrame) -> DataFrame:
    """city, year, month, days, clear_days from day_clear_hours."""
    return (days.groupBy("city", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count(F.when(F.col("clear_day"), 1)).alias("clear_days")))


def clear_years(months: DataFrame, min_days: int = MIN_CLEAR_DAYS,
                spring: Sequence[int] = SPRING_MONTHS) -> DataFrame:
    """year (text) and city whose months in ``spring`` all have min_days clear days."""
    return (months.where(F.col("month").isin(list(spring)) & (F.col("clear_days") >= min_days))
            .groupBy("city", "year").agg(F.count(F.lit(1)).alias("_m"))
            .where(F.col("_m") == len(set(spring)))
            .select(F.col("year").cast("string").alias("year"), "city"))


def spring_flags(flags: DataFrame, ts: str = "ts", spring: Sequence[int] = SPRING_MONTHS) -> DataFrame:
    return flags.where(F.month(ts).isin(list(spring)))


def city_day_clear_hours(spark: SparkSession, data_dir: str, *,
                         min_hours: int = MIN_CLEAR_HOURS) -> DataFrame:
    """Per city and date: readings, clear readings and whether the day is clear."""
    flags = clear_flags(tables.series_lines(spark, data_dir))
    return day_clear_hours(flags, min_hours=min_hours)


def clear_days_by_month(spark: SparkSession, data_dir: str, *,
                        min_hours: int = MIN_CLEAR_HOURS) -> DataFrame:
    """Per city and month: dates with a reading and clear days."""
    return month_clear_days(city_day_clear_hours(spark, data_dir, min_hours=min_hours))


def clear_sky_cities(spark: SparkSession, data_dir: str, *,
                     label: str = CLEAR_LABEL, min_hours: int = MIN_CLEAR_HOURS,
                     min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """Per year, the cities with at least ``min_days`` clear days in March, April and May."""
    flags = spring_flags(clear_flags(tables.series_lines(spark, data_dir), label=label)
                         .select("city", "ts", "clear"))
    days = day_clear_hours(flags, min_hours=min_hours).where(F.col("clear_day"))
    return clear_years(month_clear_days(days), min_days=min_days)


def clear_sky_cities_local(spark: SparkSession, data_dir: str, *,
                           offset_at: str | None = DEFAULT_OFFSET_AT,
                           min_hours: int = MIN_CLEAR_HOURS,
                           min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """The clear-spring query after shifting every reading to the city's local time.

    Readings are first counted per city and hour (readings with the clear
    label, combined map-side): the shift depends only on the city and the
    hour, and a city found in many files is then no hot key in the join to
    its zone offset. A city without a zone fails the job.
    """
    cells = clear_flags(tables.series_lines(spark, data_dir), first_hour=0, last_hour=23)
    hourly = cells.groupBy("city", "ts").agg(
        F.count(F.when(F.col("cell") == F.lit(CLEAR_LABEL), 1)).alias("labelled"))
    geo, sites = load_geography(spark, data_dir, offset_at)
    joined = attach_geography(hourly, geo.select("city", "offset_h"), sites)
    local = joined.withColumn(
        "local_ts",
        F.when(F.col("offset_h").isNull(),
               F.raise_error(F.concat(F.lit("city without a time zone: "), F.col("city"))))
        .otherwise(shift_hours("ts", F.col("offset_h"))).cast("timestamp_ntz"))
    flags = local.withColumn(
        "clear", F.when(F.hour("local_ts").between(7, 20), F.col("labelled")).otherwise(F.lit(0)))
    days = day_clear_hours(spring_flags(flags, "local_ts"), "local_ts", min_hours).where(F.col("clear_day"))
    return clear_years(month_clear_days(days), min_days=min_days)


def top_clear_cities_per_country(spark: SparkSession, data_dir: str, *, k: int = 5,
                                 min_hours: int = MIN_CLEAR_HOURS) -> DataFrame:
    """Per country and year, the ``k`` cities with the most clear days."""
    days = city_day_clear_hours(spark, data_dir, min_hours=min_hours).where(F.col("clear_day"))
    per_year = days.groupBy("city", F.year("day").alias("year")) \
        .agg(F.count(F.lit(1)).alias("clear_days"))
    countries, sites = load_countries(spark, data_dir)
    joined = attach_geography(per_year, countries, sites)
    w = Window.partitionBy("country", "year").orderBy(F.desc("clear_days"), F.asc("city"))
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country", "year", F.col("rank").cast("int").alias("rank"), "city",
                         "clear_days")


# Reference SQL (DuckDB): clear flags per description reading, then days.
CLEAR_DAYS_SQL = """
flags AS (
  SELECT city, ts, CASE WHEN cell = 'sky is clear' AND hour(ts) BETWEEN 7 AND 20 THEN 1 ELSE 0 END AS clear
  FROM wide_cells WHERE measure = 'weather_description'
),
days AS (
  SELECT city, CAST(ts AS DATE) AS day, count(*) AS readings, sum(clear) AS clear_hours
  FROM flags GROUP BY ALL
)"""

# Reference SQL (DuckDB) of clear_sky_cities.
CLEAR_SKY_CITIES_SQL = with_ctes(WIDE_CELLS_SQL, CLEAR_DAYS_SQL) + """
SELECT CAST(y AS VARCHAR) AS year, city FROM (
  SELECT city, year(day) AS y, month(day) AS m FROM days WHERE clear_hours >= 10
  GROUP BY ALL HAVING count(*) >= 15)
WHERE m IN (3, 4, 5) GROUP BY ALL HAVING count(*) = 3
"""

# Reference SQL (DuckDB) of city_day_clear_hours.
CITY_DAY_CLEAR_HOURS_SQL = with_ctes(WIDE_CELLS_SQL, CLEAR_DAYS_SQL) + """
SELECT city, day, readings, CAST(clear_hours AS BIGINT) AS clear_hours, clear_hours >= 10 AS clear_day FROM days
"""

# Reference SQL (DuckDB) of clear_days_by_month.
CLEAR_DAYS_BY_MONTH_SQL = with_ctes(WIDE_CELLS_SQL, CLEAR_DAYS_SQL) + """
SELECT city, year(day) AS year, month(day) AS month, count(*) AS days,
       count(*) FILTER (WHERE clear_hours >= 10) AS clear_days
FROM days GROUP BY ALL
"""

# Reference SQL (DuckDB) of top_clear_cities_per_country.
TOP_CLEAR_CITIES_PER_COUNTRY_SQL = with_ctes(WIDE_CELLS_SQL, SITE_GEOGRAPHY_SQL, CLEAR_DAYS_SQL) + """
SELECT country, year, rank, city, clear_days FROM (
  SELECT c.country, y.year, y.city, y.clear_days,
         CAST(row_number() OVER (PARTITION BY c.country, y.year ORDER BY y.clear_days DESC, y.city) AS INTEGER) AS rank
  FROM (SELECT city, year(day) AS year, count(*) AS clear_days FROM days WHERE clear_hours >= 10 GROUP BY ALL) y
  LEFT JOIN site_country c USING (city))
WHERE rank <= 5
"""

# Reference SQL (DuckDB) of clear_sky_cities_local.
CLEAR_SKY_CITIES_LOCAL_SQL = with_ctes(WIDE_CELLS_SQL, SITE_GEOGRAPHY_SQL, """
lflags AS (
  SELECT w.city, w.ts + to_hours(g.offset_h) AS lt, w.cell
  FROM wide_cells w LEFT JOIN site_geo g USING (city) WHERE w.measure = 'weather_description'
),
ldays AS (
  SELECT city, CAST(lt AS DATE) AS day FROM lflags
  WHERE month(lt) IN (3, 4, 5)
  GROUP BY ALL HAVING count(*) FILTER (WHERE cell = 'sky is clear' AND hour(lt) BETWEEN 7 AND 20) >= 10
)""") + """
SELECT CAST(y AS VARCHAR) AS year, city FROM (
  SELECT city, year(day) AS y, month(day) AS m FROM ldays GROUP BY ALL HAVING count(*) >= 15)
GROUP BY ALL HAVING count(*) = 3
"""
