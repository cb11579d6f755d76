"""The headline questions answered over the message feed, in batch.

The feed carries one reading per message and is the largest input; one
relay city can hold a large share of it. Re-deliveries (equal topic, key
and value text) count once: they are collapsed by a grouped aggregation on
the message identity, combined map-side, so a hot city is spread over its
many distinct values. Each query then applies the same rules as its
wide-file counterpart and matches what the streaming jobs hold once the
feed is drained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import (CLEAR_LABEL, DESCRIPTION_TOPIC, NUMERIC_MEASURES,
                                     cell_number)
from stratus.functions.timefuncs import DEFAULT_OFFSET_AT
from stratus.plans.clear_sky import (MIN_CLEAR_DAYS, MIN_CLEAR_HOURS, clear_years,
                                     day_clear_hours, month_clear_days, spring_flags)
from stratus.plans.country_stats import pooled_country_month_stats
from stratus.plans.readings import (FEED_SQL, SITE_GEOGRAPHY_SQL, TEMPERATURE_MAX, load_countries,
                                    load_geography, with_ctes)
from stratus.plans.seasonal_gap import (RANK_SQL, TOP_K, gap_sql, midday_local_temperatures,
                                        rank_gaps, seasonal_means)
from stratus.sources import tables
from stratus.sources.feed import distinct_messages, split_messages


def feed_readings(spark: SparkSession, data_dir: str, topics: Sequence[str]) -> DataFrame:
    """Distinct messages of ``topics``, split into city, measure, ts and cell text."""
    m = tables.feed_messages(spark, data_dir).where(F.col("topic").isin(list(topics)))
    return split_messages(distinct_messages(m))


def monthly_country_stats_feed(spark: SparkSession, data_dir: str, *,
                               temperature_max: float = TEMPERATURE_MAX) -> DataFrame:
    """Monthly country statistics of temperature, humidity and pressure from the feed."""
    r = feed_readings(spark, data_dir, NUMERIC_MEASURES).withColumn("value", cell_number("cell")) \
        .where(F.col("value").isNotNull()) \
        .where((F.col("measure") != F.lit("temperature")) | (F.col("value") <= F.lit(temperature_max)))
    countries, sites = load_countries(spark, data_dir)
    return pooled_country_month_stats(r.select("city", "measure", "ts", "value"), countries, sites,
                                      F.year("ts"), F.month("ts"))


def clear_sky_cities_feed(spark: SparkSession, data_dir: str, *, min_hours: int = MIN_CLEAR_HOURS,
                          min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """Per year, the cities whose March, April and May are clear, from the description topic."""
    r = feed_readings(spark, data_dir, [DESCRIPTION_TOPIC])
    clear = (F.col("cell") == F.lit(CLEAR_LABEL)) & F.hour("ts").between(7, 20)
    flags = spring_flags(r.select("city", "ts", clear.cast("int").alias("clear")))
    days = day_clear_hours(flags, min_hours=min_hours).where(F.col("clear_day"))
    return clear_years(month_clear_days(days), min_days=min_days)


def seasonal_gap_ranking_feed(spark: SparkSession, data_dir: str, *,
                              offset_at: str | None = DEFAULT_OFFSET_AT, k: int = TOP_K) -> DataFrame:
    """Per country and year, the k smallest summer-minus-winter midday gaps, from the feed.

    A reading of a city absent from the sites fails the job.
    """
    r = feed_readings(spark, data_dir, ["temperature"]).withColumn("value", cell_number("cell")) \
        .where(F.col("value").isNotNull())
    geo, sites = load_geography(spark, data_dir, offset_at)
    temps = midday_local_temperatures(r.select("city", "ts", "value"), geo, sites)
    return rank_gaps(seasonal_means(temps), k=k)


# Reference SQL (DuckDB): numeric feed readings, re-deliveries once.
FEED_NUMBERS_SQL = """
feed_num AS (
  SELECT city, measure, ts,
         CASE WHEN cell IS NULL OR cell IN ('', 'NaN') THEN NULL ELSE CAST(cell AS DOUBLE) END AS value
  FROM feed_split WHERE measure IN ('temperature', 'humidity', 'pressure')
)"""

# Reference SQL (DuckDB) of monthly_country_stats_feed.
MONTHLY_COUNTRY_STATS_FEED_SQL = with_ctes(FEED_SQL, SITE_GEOGRAPHY_SQL, FEED_NUMBERS_SQL) + """
SELECT c.country, CAST(year(r.ts) AS VARCHAR) AS year,
       lpad(CAST(month(r.ts) AS VARCHAR), 2, '0') AS month,
       CASE r.measure WHEN 'temperature' THEN 'Temperature' WHEN 'humidity' THEN 'Humidity'
            ELSE 'Pressure' END AS measurementType,
       avg(r.value) AS mean, stddev_pop(r.value) AS stdDev, max(r.value) AS max, min(r.value) AS min
FROM feed_num r LEFT JOIN site_country c USING (city)
WHERE r.value IS NOT NULL AND (r.measure <> 'temperature' OR r.value <= 350)
GROUP BY ALL
"""

# Reference SQL (DuckDB) of clear_sky_cities_feed.
CLEAR_SKY_CITIES_FEED_SQL = with_ctes(FEED_SQL, """
fdays AS (
  SELECT city, CAST(ts AS DATE) AS day FROM feed_split
  WHERE measure = 'weather_description' AND month(ts) IN (3, 4, 5)
  GROUP BY ALL
  HAVING count(*) FILTER (WHERE cell = 'sky is clear' AND hour(ts) BETWEEN 7 AND 20) >= 10
)""") + """
SELECT CAST(y AS VARCHAR) AS year, city FROM (
  SELECT city, year(day) AS y, month(day) AS m FROM fdays GROUP BY ALL HAVING count(*) >= 15)
GROUP BY ALL HAVING count(*) = 3
"""

# Reference SQL (DuckDB) of seasonal_gap_ranking_feed.
SEASONAL_GAP_RANKING_FEED_SQL = gap_sql(
    "t.ts + to_hours(g.offset_h)", fragments=(FEED_SQL, FEED_NUMBERS_SQL),
    temperatures="SELECT city, ts, value FROM feed_num WHERE measure = 'temperature'") + RANK_SQL
