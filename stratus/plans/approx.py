"""Approximate aggregates for inputs where exact ones are too costly.

Medians and percentiles use Spark's mergeable quantile sketch
(``percentile_approx``), distinct counts use HyperLogLog++
(``approx_count_distinct``); both combine partial sketches map-side, so
memory per group is bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import is_missing, measure_label
from stratus.functions.timefuncs import epoch_seconds, two_digits
from stratus.operators.geo import attach_geography
from stratus.plans.readings import load_countries, numeric_readings
from stratus.sources import tables
from stratus.sources.feed import split_messages
from stratus.sources.wide import wide_cells

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_country_month_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, year, month and measure: exact reading count and an approximate median."""
    r = numeric_readings(tables.series_lines(spark, data_dir))
    countries, sites = load_countries(spark, data_dir)
    j = attach_geography(r.select("city", "measure", "ts", "value"), countries, sites)
    return j.groupBy("country", F.year("ts").cast("string").alias("year"),
                     two_digits(F.month("ts")).alias("month"),
                     measure_label("measure").alias("measurementType")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median"))


def approx_distinct_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, an estimate of the distinct cities reporting usable temperature."""
    files = wide_cells(tables.series_lines(spark, data_dir), ["temperature"]) \
        .where(~is_missing("cell")).select("city", "ts")
    feed = split_messages(tables.feed_messages(spark, data_dir).where(F.col("topic") == "temperature")) \
        .where(~is_missing("cell")).select("city", "ts")
    # Readings collapse to distinct (city, date) pairs, combined map-side, before
    # the join to countries, so the join never sees individual readings.
    pairs = files.unionByName(feed).select("city", F.to_date("ts").alias("day")).distinct()
    countries, sites = load_countries(spark, data_dir)
    j = attach_geography(pairs, countries, sites)
    return j.groupBy("country", "day").agg(
        F.approx_count_distinct("city", DISTINCT_RSD).alias("cities"))


def message_delay_seconds(messages: DataFrame) -> DataFrame:
    """Add ``ts`` (the reported hour) and ``delay_s``: landing time minus that hour, whole seconds."""
    m = split_messages(messages)
    micros = F.unix_micros("landed_at") - epoch_seconds("ts") * F.lit(1_000_000)
    delay = F.signum(micros) * F.floor(F.abs(micros) / F.lit(1_000_000))
    return m.withColumn("delay_s", delay.cast("bigint"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and month of the reported hour: message count and approximate delay percentiles."""
    d = message_delay_seconds(tables.feed_messages(spark, data_dir))
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    g = d.groupBy("topic", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("topic", "year", "month", "n",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95"),
                    F.col("_q")[2].cast("bigint").alias("p99"))
