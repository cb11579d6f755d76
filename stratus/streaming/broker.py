"""Monthly country statistics from a stream in message-broker form.

The caller supplies the stream: ``topic``, ``key`` and ``value`` (text or UTF-8
bytes), ``offset`` and ``timestamp``, as Spark's Kafka source gives them. Readings
come on the topics temperature, humidity and pressure; the city file comes on
the topic cityatt, and a city's last row counts for all its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import NUMERIC_MEASURES, measure_limit
from stratus.operators.geo import city_countries
from stratus.operators.joins import bounded_broadcast
from stratus.plans.country_stats import merge_moments, partial_moments
from stratus.streaming.keyed_table import KeyedTable
from stratus.streaming.live_tables import CITY, city_rows, last_city_rows, readings_of
from stratus.streaming.runner import drain, stream_paths

CITY_TOPIC = "cityatt"
READING = "city string, measure string, ts timestamp_ntz, cell string, part string"
MOMENTS = ("part string, city string, _y int, _mo int, measure string, _n bigint, _mean double, _m2 double, "
           "_min double, _max double")


def stream_broker_country_stats(spark: SparkSession, stream: DataFrame, boundaries: DataFrame, *,
                                output: str | None = None, checkpoint: str | None = None,
                                city_parts: int = 1) -> DataFrame:
    """Drain ``stream`` and return the mean, population deviation, maximum and
    minimum of each measure per country and month.

    Three keyed tables are updated in place: the distinct readings, a day a part
    (or ``city_parts`` a day), so that a message sent again counts once however
    late; each part's moments per city and month; and the cities. Countries are
    looked up on reading, so a corrected city moves with all its readings. Rows
    of the city file that aren't a name and two numbers are ignored. Empty and
    'NaN' cells and temperatures above the limit are dropped, and so are
    readings that can't be parsed. A restart on the same ``output`` and
    ``checkpoint`` goes on where the stream stopped.
    """
    out, ck = stream_paths(spark, "broker-country-stats", output, checkpoint)
    cities = KeyedTable(spark, f"{out}/cities", CITY)
    readings = KeyedTable(spark, f"{out}/readings", READING)
    moments = KeyedTable(spark, f"{out}/moments", MOMENTS)
    part = F.concat_ws("-", F.date_format("ts", "yyyyMMdd"), F.pmod(F.xxhash64("city"), F.lit(city_parts)))
    messages = stream.select(
        F.col("topic").cast("string").alias("topic"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), F.col("offset").alias("msg_id"), F.col("timestamp").alias("landed_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        cities.merge(city_rows(batch.where(F.col("topic") == CITY_TOPIC)), batch_id, last_city_rows)
        sent = readings_of(batch.where(F.col("topic").isin(list(NUMERIC_MEASURES)))).withColumn("value", F.col("cell").try_cast("double"))
        usable = sent.where(F.col("value").isNotNull() & ((F.col("topic") != "temperature") | (F.col("value") <= measure_limit("topic"))))
        touched = readings.merge(usable.withColumnRenamed("topic", "measure").withColumn("part", part), batch_id,
                                 lambda rows: rows.distinct())
        numbers = readings.read(touched).withColumn("value", F.col("cell").cast("double"))
        moments.replace(partial_moments(numbers, "part", "city", F.year("ts").alias("_y"), F.month("ts").alias("_mo"), "measure"),
                        touched, batch_id)

    drain(messages.writeStream.foreachBatch(write), ck)
    known = cities.read()
    countries = city_countries(known, boundaries)
    return merge_moments(moments.read().drop("part").join(bounded_broadcast(countries, bound=known), "city", "left"))
