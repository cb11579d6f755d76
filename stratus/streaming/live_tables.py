"""Tables kept up to date from live topics: observations, latest readings, cities.

All of them are exact for any order and split of the messages, however late
these land, since they keep what later messages are compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import NUMERIC_MEASURES, is_missing
from stratus.functions.timefuncs import try_parse_ts
from stratus.sources import tables
from stratus.sources.feed import split_messages
from stratus.streaming.keyed_table import KeyedTable
from stratus.streaming.runner import drain, stream_paths
from stratus.streaming.sources import table_stream

DELIVERY = "city string, topic string, ts timestamp_ntz, cell string, landed_at timestamp, msg_id bigint, part string"
LANDING = ("landed_at", "msg_id")
# Parts of a table that is dealt by a hash of its key.
HASH_PARTS = 16


def readings_of(messages: DataFrame) -> DataFrame:
    """city, topic, ts, cell, landed_at and msg_id of the messages that hold a reading."""
    numeric = F.col("topic").isin(list(NUMERIC_MEASURES))
    m = split_messages(messages, strict=False).withColumn("ts", try_parse_ts(F.col("dt_text")))
    missing = F.when(numeric, is_missing("cell")).otherwise(F.coalesce(F.col("cell"), F.lit("")) == "")
    return m.where(F.col("ts").isNotNull() & ~missing).select("city", "topic", "ts", "cell", *LANDING)


def first_landings(deliveries: DataFrame) -> DataFrame:
    """One row per reading as sent: re-deliveries count at their first landing."""
    first = F.min(F.struct(*LANDING)).alias("first")
    return deliveries.groupBy("part", "city", "topic", "ts", "cell").agg(first) \
        .select("city", "topic", "ts", "cell", "first.*", "part")


# ---------------------------------------------------------------- observations

OBSERVATION = ("city string, datetime timestamp_ntz, temperature double, humidity double, pressure double, "
               "weather string, part string")


def observations(readings: DataFrame) -> DataFrame:
    """One row per city and hour; of several readings of a topic, the one landed last counts."""
    last = lambda topic: F.max_by(F.when(F.col("topic") == topic, F.col("cell")),
                                  F.when(F.col("topic") == topic, F.struct(*LANDING)))
    return readings.groupBy("part", "city", F.col("ts").alias("datetime")).agg(
        *(last(t).cast("double").alias(t) for t in NUMERIC_MEASURES), last("weatherforecast").alias("weather"))


def stream_hourly_observations(spark: SparkSession, data_dir: str, *, output: str | None = None,
                               checkpoint: str | None = None, city_parts: int = 1,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The four live reading topics joined to one observation per city and hour.

    Two tables with the same parts, a day each (or ``city_parts`` a day, for
    large feeds), are updated in place: the readings as sent, and the
    observations. A late message rewrites its own day only.
    """
    out, ck = stream_paths(spark, "hourly-observations", output, checkpoint)
    readings = KeyedTable(spark, f"{out}/readings", DELIVERY)
    table = KeyedTable(spark, f"{out}/observations", OBSERVATION)
    part = F.concat_ws("-", F.date_format("ts", "yyyyMMdd"), F.pmod(F.xxhash64("city"), F.lit(city_parts)))

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = readings.merge(readings_of(batch).withColumn("part", part), batch_id, first_landings)
        table.replace(observations(readings.read(touched)), touched, batch_id)

    feed = table_stream(spark, data_dir, tables.FEED_MESSAGES, max_files_per_trigger)
    drain(feed.writeStream.foreachBatch(write), ck)
    return table.read().drop("part")


HOURLY_OBSERVATIONS_SQL = """
WITH split AS (
  SELECT msg_key AS city, topic, split_part(value, ',', 1) AS dt, substr(value, instr(value, ',') + 1) AS cell,
         min((landed_at, msg_id)) AS landing
  FROM feed_messages GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, topic, dt ORDER BY landing DESC) AS r FROM split
  WHERE cell <> '' AND (topic = 'weatherforecast' OR cell <> 'NaN'))
SELECT city, dt::TIMESTAMP AS datetime,
       max(CASE WHEN topic = 'temperature' THEN cell::DOUBLE END) AS temperature,
       max(CASE WHEN topic = 'humidity' THEN cell::DOUBLE END) AS humidity,
       max(CASE WHEN topic = 'pressure' THEN cell::DOUBLE END) AS pressure,
       max(CASE WHEN topic = 'weatherforecast' THEN cell END) AS weather
FROM ranked WHERE r = 1 GROUP BY city, dt
"""


# ---------------------------------------------------------------- latest reading

def newest_readings(deliveries: DataFrame) -> DataFrame:
    """The first landings of each city's and topic's newest hour; no older one can count again."""
    newest = deliveries.groupBy("city", "topic").agg(F.max("ts").alias("ts"))
    return first_landings(deliveries.join(newest, ["city", "topic", "ts"], "left_semi"))


def stream_latest_reading(spark: SparkSession, data_dir: str, *, output: str | None = None,
                          checkpoint: str | None = None, parts: int = HASH_PARTS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The most recent reading (by reading time) of every city and measure.

    A keyed table holds the readings of each key's newest hour only. Of
    several, the one landed last counts.
    """
    out, ck = stream_paths(spark, "latest-reading", output, checkpoint)
    table = KeyedTable(spark, out, DELIVERY)
    part = F.pmod(F.xxhash64("city", "topic"), F.lit(parts)).cast("string")
    feed = table_stream(spark, data_dir, tables.FEED_MESSAGES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        usable = readings_of(batch).where(~is_missing("cell")).withColumn("part", part)
        table.merge(usable, batch_id, newest_readings)

    drain(feed.writeStream.foreachBatch(write), ck)
    last = table.read().groupBy("city", "topic").agg(F.max_by(F.struct("ts", "cell"), F.struct(*LANDING)).alias("last"))
    numeric = F.col("topic").isin(list(NUMERIC_MEASURES))
    return last.select(
        "city", F.when(numeric, F.col("topic")).otherwise(F.lit("weather_description")).alias("measure"), "last.ts",
        F.when(numeric, F.col("last.cell").try_cast("double")).alias("value"),
        F.when(~numeric, F.col("last.cell")).alias("label"))


LATEST_READING_SQL = """
WITH split AS (
  SELECT msg_key AS city, topic, split_part(value, ',', 1)::TIMESTAMP AS ts,
         substr(value, instr(value, ',') + 1) AS cell, min((landed_at, msg_id)) AS landing
  FROM feed_messages GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, topic ORDER BY ts DESC, landing DESC) AS r FROM split
  WHERE cell NOT IN ('', 'NaN'))
SELECT city, CASE topic WHEN 'weatherforecast' THEN 'weather_description' ELSE topic END AS measure, ts,
       CASE WHEN topic <> 'weatherforecast' THEN cell::DOUBLE END AS value,
       CASE WHEN topic = 'weatherforecast' THEN cell END AS label
FROM ranked WHERE r = 1
"""


# ---------------------------------------------------------------- cities

CITY = "city string, latitude double, longitude double, landed_at timestamp, msg_id bigint, part string"
CITY_HEADER = "City,Latitude,Longitude"
BROKEN_ROW = "msg_id bigint, topic string, msg_key string, value string, landed_at timestamp"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def city_fields(value: str = "value") -> tuple[Column, Column]:
    """The fields of a row of the city file, and whether there are three, the first
    not empty and the others decimal numbers."""
    fields = F.split(value, ",", -1)
    valid = ((F.size(fields) == 3) & (F.get(fields, F.lit(0)) != "")
             & F.get(fields, F.lit(1)).rlike(_DECIMAL) & F.get(fields, F.lit(2)).rlike(_DECIMAL))
    return fields, F.coalesce(valid, F.lit(False))


def city_rows(messages: DataFrame, parts: int = HASH_PARTS) -> DataFrame:
    """The valid rows of the city file among ``messages`` (value, landed_at, msg_id)."""
    fields, valid = city_fields()
    rows = messages.where(valid).select(
        F.get(fields, F.lit(0)).alias("city"), F.get(fields, F.lit(1)).try_cast("double").alias("latitude"),
        F.get(fields, F.lit(2)).try_cast("double").alias("longitude"), *LANDING)
    return rows.withColumn("part", F.pmod(F.xxhash64("city"), F.lit(parts)).cast("string"))


def last_city_rows(rows: DataFrame) -> DataFrame:
    """Of each city the row that landed last."""
    last = F.max_by(F.struct("latitude", "longitude", *LANDING), F.struct(*LANDING)).alias("last")
    return rows.groupBy("part", "city").agg(last).select("city", "last.*", "part")


def stream_city_dimension(spark: SparkSession, data_dir: str, *, output: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The city dimension, kept up to date from its live topic.

    The last valid row of a city counts. Broken rows change nothing and go to
    ``<output>/quarantine``; copies of the header row are dropped.
    """
    out, ck = stream_paths(spark, "city-dimension", output, checkpoint)
    cities = KeyedTable(spark, f"{out}/cities", CITY)

    def write(batch: DataFrame, batch_id: int) -> None:
        broken = batch.where(~city_fields()[1] & ~F.col("value").eqNullSafe(CITY_HEADER))
        broken.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        cities.merge(city_rows(batch), batch_id, last_city_rows)

    stream = table_stream(spark, data_dir, tables.CITYATT_MESSAGES, max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(write), ck)
    return cities.read().select("city", "latitude", "longitude", "landed_at")


CITY_DIMENSION_SQL = r"""
WITH valid AS (
  SELECT string_split(value, ',') AS f, landed_at, msg_id FROM cityatt_messages
  WHERE regexp_full_match(value, '[^,]+,[+-]?([0-9]+\.?[0-9]*|\.[0-9]+),[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY landed_at DESC, msg_id DESC) AS r FROM valid)
SELECT f[1] AS city, f[2]::DOUBLE AS latitude, f[3]::DOUBLE AS longitude, landed_at FROM ranked WHERE r = 1
"""
