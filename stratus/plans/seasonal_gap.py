"""Summer-minus-winter midday temperature gap per city, and its ranking.

Temperature readings of the chosen years (by the recorded datetime) below
1000 are moved to the city's local time. Midday readings (local hours 12 to
15) of local months 6-9 (summer) and 1-4 (winter) are averaged per city and
local year in one conditional aggregation; the gap is summer minus winter,
or the single season's mean when only one exists. Within each country and
year the three smallest gaps are kept, ties by city, counting only
countries that have a gap in the first year. The top-k is a ranking window
that Spark evaluates with a per-group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.functions.timefuncs import DEFAULT_OFFSET_AT, shift_hours, to_local_historical
from stratus.operators.geo import attach_geography
from stratus.plans.readings import (SITE_GEOGRAPHY_SQL, WIDE_CELLS_SQL, load_geography,
                                    temperature_readings, with_ctes)
from stratus.sources import tables

YEARS = (2016, 2017)
VALUE_BELOW = 1000.0
MIDDAY_HOURS = (12, 15)
SUMMER_MONTHS = (6, 7, 8, 9)
WINTER_MONTHS = (1, 2, 3, 4)
TOP_K = 3


def midday_local_temperatures(readings: DataFrame, geo: DataFrame, sites: DataFrame, *,
                              years: Sequence[int] = YEARS, value_below: float = VALUE_BELOW,
                              historical: bool = False,
                              hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """city, country, local_ts, value_sum and n for midday hours of summer and winter months.

    Readings are first collapsed to one row per city and hour (sum and
    count, combined map-side): the time shift and every later step depend
    only on the city and the hour, and a city reported in many files (or
    by many relays) is no longer a hot key in the join to the geography.
    A reading of a city absent from the sites fails the job.
    """
    lo, hi = min(years), max(years)
    r = readings.where(
        (F.col("ts") >= F.make_timestamp_ntz(F.lit(lo), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
        & (F.col("ts") < F.make_timestamp_ntz(F.lit(hi + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
        & F.year("ts").isin(list(years))
        & (F.col("value") < F.lit(value_below)))
    hourly = r.groupBy("city", "ts").agg(F.sum("value").alias("value_sum"),
                                         F.count(F.lit(1)).alias("n"))
    g = geo.select("city", "country", "tz", "offset_h", F.lit(True).alias("_known"))
    joined = attach_geography(hourly, g, sites)
    if historical:
        local = to_local_historical("ts", known_or_fail("tz"))
    else:
        local = shift_hours("ts", known_or_fail("offset_h"))
    out = joined.withColumn("local_ts", local).withColumn("country", known_or_fail("country"))
    months = list(SUMMER_MONTHS) + list(WINTER_MONTHS)
    return (out.where(F.hour("local_ts").between(*hours) & F.month("local_ts").isin(months))
            .select("city", "country", "local_ts", "value_sum", "n"))


def known_or_fail(column: str) -> Column:
    """``column`` of the joined geography; a reading whose city is absent from the sites fails.

    The check sits inside the expression the later filters evaluate, so the
    optimizer cannot turn the outer join into an inner one and silently
    drop the reading.
    """
    return F.when(F.col("_known").isNull(), F.raise_error(
        F.concat(F.lit("city absent from the sites: "), F.col("city")))).otherwise(F.col(column))


def seasonal_means(temps: DataFrame, require_both: bool = False) -> DataFrame:
    """city, country, year, winter, summer, gap per city and local year.

    ``temps`` holds per-hour sums and counts; a season's mean is the sum of
    its readings over their count, so it equals the mean of the readings.
    """
    m = F.month("local_ts")

    def mean(months: Sequence[int]) -> Column:
        inside = m.isin(list(months))
        return F.try_divide(F.sum(F.when(inside, F.col("value_sum"))),
                            F.sum(F.when(inside, F.col("n"))))

    agg = temps.groupBy("city", "country", F.year("local_ts").alias("year")).agg(
        mean(WINTER_MONTHS).alias("winter"), mean(SUMMER_MONTHS).alias("summer"))
    gap = F.coalesce(F.col("summer") - F.col("winter"), F.col("summer"), F.col("winter"))
    out = agg.withColumn("gap", gap)
    if require_both:
        out = out.where(F.col("summer").isNotNull() & F.col("winter").isNotNull())
    return out


def rank_gaps(gaps: DataFrame, years: Sequence[int] = YEARS, k: int = TOP_K) -> DataFrame:
    """nation_city, year, temperatureGap: the k smallest gaps per country and year.

    Only countries with a gap in the first year count. Such a country has a
    ranked row in that year, so the few ranked rows tell, and the gaps are
    computed once.
    """
    g = gaps.where(F.col("country").isNotNull() & F.col("year").isin(list(years)))
    w = Window.partitionBy("country", "year").orderBy(F.col("gap").asc(), F.col("city").asc())
    top = g.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    in_first = F.max(F.col("year") == F.lit(years[0])).over(Window.partitionBy("country"))
    top = top.withColumn("_in_first", in_first).where("_in_first")
    return top.select(F.concat_ws("/", "country", "city").alias("nation_city"),
                      F.col("year").cast("string").alias("year"),
                      F.col("gap").alias("temperatureGap"))


def _gaps(spark: SparkSession, data_dir: str, offset_at: str | None, historical: bool,
          require_both: bool) -> DataFrame:
    readings = temperature_readings(tables.series_lines(spark, data_dir), temperature_max=None)
    geo, sites = load_geography(spark, data_dir, offset_at)
    temps = midday_local_temperatures(readings, geo, sites, historical=historical)
    return seasonal_means(temps, require_both=require_both)


def seasonal_gap_ranking(spark: SparkSession, data_dir: str, *,
                         offset_at: str | None = DEFAULT_OFFSET_AT, k: int = TOP_K) -> DataFrame:
    """Per country and year 2016 and 2017, the k cities with the smallest seasonal gap."""
    return rank_gaps(_gaps(spark, data_dir, offset_at, False, False), k=k)


def seasonal_gap_both_seasons(spark: SparkSession, data_dir: str, *,
                              offset_at: str | None = DEFAULT_OFFSET_AT, k: int = TOP_K) -> DataFrame:
    """The ranking restricted to cities with both a summer and a winter mean."""
    return rank_gaps(_gaps(spark, data_dir, offset_at, False, True), k=k)


def seasonal_gap_historical(spark: SparkSession, data_dir: str, *, k: int = TOP_K) -> DataFrame:
    """The ranking with local time following each zone's daylight-saving history."""
    return rank_gaps(_gaps(spark, data_dir, None, True, False), k=k)


def city_seasonal_gaps(spark: SparkSession, data_dir: str, *,
                       offset_at: str | None = DEFAULT_OFFSET_AT) -> DataFrame:
    """Every city and local year: winter and summer midday means and their gap."""
    gaps = _gaps(spark, data_dir, offset_at, False, False)
    return gaps.select("city", F.col("year").cast("int").alias("year"), "winter", "summer", "gap")


def gap_sql(local_time: str, require_both: bool = False, fragments: tuple[str, ...] = (WIDE_CELLS_SQL,),
            temperatures: str = "SELECT city, ts, value FROM num_cells WHERE measure = 'temperature'") -> str:
    """Reference SQL (DuckDB) of the per-city gaps, ending in a ``gaps`` CTE.

    ``temperatures`` selects (city, ts, value) from the CTEs of ``fragments``.
    """
    both = "WHERE s IS NOT NULL AND w IS NOT NULL" if require_both else ""
    return with_ctes(*fragments, SITE_GEOGRAPHY_SQL, f"""
gt AS (
  SELECT city, ts, value FROM ({temperatures})
  WHERE value < 1000 AND year(ts) IN (2016, 2017)
),
gl AS (
  SELECT t.city, g.country, {local_time} AS lt, t.value FROM gt t JOIN site_geo g USING (city)
),
gm AS (
  SELECT city, country, year(lt) AS y,
         avg(value) FILTER (WHERE month(lt) BETWEEN 1 AND 4) AS w,
         avg(value) FILTER (WHERE month(lt) BETWEEN 6 AND 9) AS s
  FROM gl WHERE hour(lt) BETWEEN 12 AND 15 AND month(lt) IN (1, 2, 3, 4, 6, 7, 8, 9)
  GROUP BY ALL
),
gaps AS (
  SELECT city, country, y, coalesce(s - w, s, w) AS gap FROM gm {both}
)""")


RANK_SQL = """
SELECT country || '/' || city AS nation_city, CAST(y AS VARCHAR) AS year, gap AS temperatureGap
FROM (SELECT *, row_number() OVER (PARTITION BY country, y ORDER BY gap, city) AS rn
      FROM gaps WHERE country IS NOT NULL AND y IN (2016, 2017)
        AND country IN (SELECT country FROM gaps WHERE y = 2016 AND country IS NOT NULL))
WHERE rn <= 3
"""

# Reference SQL (DuckDB) of seasonal_gap_ranking.
SEASONAL_GAP_RANKING_SQL = gap_sql("t.ts + to_hours(g.offset_h)") + RANK_SQL

# Reference SQL (DuckDB) of seasonal_gap_both_seasons.
SEASONAL_GAP_BOTH_SEASONS_SQL = gap_sql("t.ts + to_hours(g.offset_h)", True) + RANK_SQL

# Reference SQL (DuckDB) of seasonal_gap_historical.
SEASONAL_GAP_HISTORICAL_SQL = gap_sql(
    "timezone(g.tz, timezone('UTC', t.ts))") + RANK_SQL

# Reference SQL (DuckDB) of city_seasonal_gaps.
CITY_SEASONAL_GAPS_SQL = gap_sql("t.ts + to_hours(g.offset_h)") + """
SELECT m.city, CAST(m.y AS INTEGER) AS year, m.w AS winter, m.s AS summer, coalesce(m.s - m.w, m.s, m.w) AS gap
FROM gm m
"""
