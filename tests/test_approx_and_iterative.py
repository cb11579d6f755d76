"""Approximate aggregates stay within their bounds; iterative clipping equals a brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.plans import approx
from stratus.plans.readings import numeric_readings
from stratus.sources import tables
from stratus.plans.readings import load_countries


def test_median_rank_within_one_percent(spark, sf001):
    got = {(r["country"], r["year"], r["month"], r["measurementType"]): (r["n"], r["median"])
           for r in approx.approx_country_month_median(spark, sf001).collect()}
    r = numeric_readings(tables.series_lines(spark, sf001))
    countries, _ = load_countries(spark, sf001)
    from stratus.functions.cells import measure_label
    from stratus.functions.timefuncs import two_digits
    full = r.join(countries, "city", "left").select(
        "country", F.year("ts").cast("string").alias("year"), two_digits(F.month("ts")).alias("month"),
        measure_label("measure").alias("measurementType"), "value").toPandas()
    for key, grp in full.groupby(["country", "year", "month", "measurementType"], dropna=False):
        key = tuple(None if (isinstance(k, float) and np.isnan(k)) else k for k in key)
        n, median = got[key]
        vals = np.sort(grp["value"].to_numpy())
        assert n == len(vals)
        lo = np.searchsorted(vals, median, "left") + 1
        hi = np.searchsorted(vals, median, "right")
        assert median in vals
        assert lo - 0.01 * n <= n / 2 + 1 <= hi + 0.01 * n + 1


def test_distinct_cities_within_ten_percent(spark, sf001):
    est = {(r["country"], r["day"]): r["cities"]
           for r in approx.approx_distinct_reporting_cities(spark, sf001).collect()}
    assert est and all(v >= 1 for v in est.values())
    # exact counts per country and day
    from stratus.functions.cells import is_missing
    from stratus.sources.feed import split_messages
    from stratus.sources.wide import wide_cells
    files = wide_cells(tables.series_lines(spark, sf001), ["temperature"]).where(~is_missing("cell"))
    feed = split_messages(tables.feed_messages(spark, sf001).where("topic = 'temperature'")) \
        .where(~is_missing("cell"))
    both = files.select("city", "ts").unionByName(feed.select("city", "ts"))
    countries, _ = load_countries(spark, sf001)
    exact = {(r["country"], r["day"]): r["n"] for r in both.join(countries, "city", "left")
             .groupBy("country", F.to_date("ts").alias("day")).agg(F.countDistinct("city").alias("n")).collect()}
    assert set(exact) == set(est)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.1 * n


def test_delay_percentiles_rank_bounds(spark, sf001):
    got = {(r["topic"], r["year"], r["month"]): r for r in approx.approx_delay_percentiles(spark, sf001).collect()}
    d = approx.message_delay_seconds(tables.feed_messages(spark, sf001)) \
        .select("topic", F.year("ts").alias("year"), F.month("ts").alias("month"), "delay_s").toPandas()
    for key, grp in d.groupby(["topic", "year", "month"]):
        vals = np.sort(grp["delay_s"].to_numpy())
        r = got[key]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = r[col]
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert lo - 0.005 * len(vals) - 1 <= target <= hi + 0.005 * len(vals) + 1


def _clip(values: np.ndarray):
    kept = values.copy()
    passes = 0
    while True:
        m, s = kept.mean(), kept.std()
        if s == 0:
            break
        keep = np.abs(kept - m) <= 3 * s
        if keep.all():
            break
        kept = kept[keep]
        passes += 1
    return len(kept), passes, kept.mean(), kept.std()
