"""Hand-computed cases on both sides of every threshold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import fmt, hours, ring, series_rows, square, write_tables
from stratus.functions.cells import repair_magnitude
from stratus.functions.timefuncs import to_local_historical, utc_offset_minutes, whole_hours
from stratus.operators import fill
from stratus.operators.geo import containing_region, region_edges
from stratus.plans import clear_sky, country_stats, seasonal_gap

WORLD = square("Etc/UTC", "zone", -180, -80, 180, 80)


def test_clear_sky_thresholds(spark, scratch):
    rules = {  # city: (first clear hour, last clear hour, months, days in May, label)
        "Exact": (7, 16, (3, 4, 5), 15, "sky is clear"),
        "Late": (11, 20, (3, 4, 5), 15, "sky is clear"),
        "Nine": (7, 15, (3, 4, 5), 15, "sky is clear"),
        "Early": (6, 15, (3, 4, 5), 15, "sky is clear"),
        "Night": (12, 21, (3, 4, 5), 15, "sky is clear"),
        "ShortMay": (7, 16, (3, 4, 5), 14, "sky is clear"),
        "Shifted": (7, 16, (4, 5, 6), 15, "sky is clear"),
        "Cased": (7, 16, (3, 4, 5), 15, "Sky is clear"),
    }
    cities = list(rules)
    lines = ["datetime," + ",".join(cities)]
    doubled = ["datetime,Doubled"]
    for month in (3, 4, 5, 6):
        for day in range(1, 16):
            for ts in hours(dt.date(2016, month, day)):
                cells = []
                for c in cities:
                    lo, hi, months, may_days, label = rules[c]
                    ok = month in months and lo <= ts.hour <= hi and not (month == 5 and day > may_days)
                    cells.append(label if ok else "mist")
                lines.append(fmt(ts) + "," + ",".join(cells))
                line = fmt(ts) + "," + ("sky is clear" if month < 6 and 7 <= ts.hour <= 11 else "mist")
                doubled += [line, line]
    folder = write_tables(spark, f"{scratch}/data", series=series_rows({
        "region_0/weather_description.csv": lines, "region_1/weather_description.csv": doubled}))
    got = {tuple(r) for r in clear_sky.clear_sky_cities(spark, folder).collect()}
    assert got == {("2016", "Exact"), ("2016", "Late"), ("2016", "Doubled")}


def _stats_tables(spark, folder):
    hum = ["datetime,A,B", "2016-03-01 00:00:00,2,4", "2016-03-01 01:00:00,4,4",
           "2016-03-01 02:00:00,,5", "2016-03-01 03:00:00,,5", "2016-03-01 04:00:00,,7",
           "2016-03-01 05:00:00,,9"]
    temp = ["datetime,A,B", "2016-03-01 00:00:00,340,350", "2016-03-01 01:00:00,,350.01"]
    pres = ["datetime,A,B", "2016-03-01 00:00:00,5000,"]
    return write_tables(
        spark, folder,
        sites=[("A", 5.0, 5.0), ("B", 6.0, 6.0)],
        boundaries=square("Xland", "country", 0, 0, 10, 10) + WORLD,
        series=series_rows({"r/humidity.csv": hum, "r/temperature.csv": temp, "r/pressure.csv": pres}))


def test_monthly_statistics(spark, scratch):
    folder = _stats_tables(spark, f"{scratch}/data")
    rows = {r["measurementType"]: r for r in country_stats.monthly_country_stats(spark, folder).collect()}
    assert set(rows) == {"Humidity", "Temperature", "Pressure"}
    expect = {"Humidity": (5, 2, 9, 2), "Temperature": (345, 5, 350, 340), "Pressure": (5000, 0, 5000, 5000)}
    for m, (mean, sd, mx, mn) in expect.items():
        r = rows[m]
        assert (r["country"], r["year"], r["month"]) == ("Xland", "2016", "03")
        assert r["mean"] == pytest.approx(mean) and r["stdDev"] == pytest.approx(sd)
        assert (r["max"], r["min"]) == (mx, mn)


def test_seasonal_gap_cases(spark, scratch):
    cities = ["A", "B", "C", "D", "E", "F"]
    feb, jul = "2016-02-15 12:00:00", "2016-07-15 12:00:00"
    lines = ["datetime," + ",".join(cities),
             f"{feb},280,290,300,270,280,",
             f"{jul},300,295,290,290,,",
             f"{jul},,1000,,,,",
             "2017-02-15 12:00:00,,,,,,280",
             "2017-07-15 12:00:00,,,,,,300"]
    sites = [("A", 1.5, 1.5), ("B", 2.5, 2.5), ("C", 3.5, 3.5), ("D", 4.5, 4.5),
             ("E", 1.5, 21.5), ("F", 1.5, 41.5)]
    bounds = (square("X", "country", 0, 0, 10, 10) + square("Y", "country", 20, 0, 30, 10)
              + square("Z", "country", 40, 0, 50, 10) + WORLD)
    folder = write_tables(spark, f"{scratch}/data", sites=sites, boundaries=bounds,
                          series=series_rows({"r/temperature.csv": lines}))
    got = sorted(tuple(r) for r in seasonal_gap.seasonal_gap_ranking(spark, folder).collect())
    assert got == sorted([("X/C", "2016", -10.0), ("X/B", "2016", 5.0), ("X/A", "2016", 20.0),
                          ("Y/E", "2016", 280.0)])


def test_local_time_offsets(spark):
    zones = ["America/Los_Angeles", "America/Phoenix", "America/St_Johns", "Asia/Kolkata", "UTC"]
    df = spark.createDataFrame([(z,) for z in zones], "tz string").select(
        "tz", whole_hours(utc_offset_minutes("tz", "2019-05-31 00:00:00")).alias("h"),
        to_local_historical(F.to_timestamp_ntz(F.lit("2016-01-15 19:00:00")), "tz").cast("string").alias("hist"))
    got = {r["tz"]: (r["h"], r["hist"]) for r in df.collect()}
    assert got == {
        "America/Los_Angeles": (-7, "2016-01-15 11:00:00"),
        "America/Phoenix": (-7, "2016-01-15 12:00:00"),
        "America/St_Johns": (-2, "2016-01-15 15:30:00"),
        "Asia/Kolkata": (5, "2016-01-16 00:30:00"),
        "UTC": (0, "2016-01-15 19:00:00")}


@pytest.mark.parametrize("limit,values,expected", [
    (350, [290.5, 350, 351, 999, 1000, 285123, 999999, -5],
     [290.5, 350, None, None, 100, 285.123, 999.999, -5]),
    (1200, [1013, 1300, 101300], [1013, 130, 101.3]),
    (100, [101, 5500], [None, 550]),
])
def test_repair_magnitude(spark, limit, values, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(repair_magnitude("x", limit)).collect()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        else:
            assert g == pytest.approx(e)


@pytest.mark.parametrize("values,expected", [
    ([None, 10, None, None, 20, None], [10, 10, 15, 15, 20, 20]),
    ([None, None, None], [None, None, None]),
])
def test_midpoint_fill(spark, values, expected):
    rows = [("k", dt.datetime(2016, 1, 31, 22) + dt.timedelta(hours=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    got = [r["v"] for r in fill.fill_midpoint(df, ["k"], "ts", "v").orderBy("ts").collect()]
    assert got == expected


def test_point_in_polygon(spark):
    edges = region_edges(spark.createDataFrame(
        ring("L", "country", [(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4)]),
        "region string, kind string, edge_no int, x1 double, y1 double, x2 double, y2 double"), "country")
    pts = {"in1": (1, 1), "in2": (1, 2), "in3": (0, 1), "out1": (3, 3), "out2": (5, 1), "out3": (4, 1)}
    points = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in pts.items()],
                                   "city string, x double, y double")
    got = {r["city"]: r["region"] for r in containing_region(points, edges).collect()}
    assert got == {"in1": "L", "in2": "L", "in3": "L", "out1": None, "out2": None, "out3": None}


def test_truncation_toward_zero(spark):
    v = spark.createDataFrame([(-122.676,)], "x double").select(F.col("x").cast("long")).first()[0]
    assert v == -122


def test_seasonal_gap_fails_on_unknown_city(spark, scratch):
    lines = ["datetime,A,Nowhere", "2016-07-15 12:00:00,290,291"]
    folder = write_tables(spark, f"{scratch}/data", sites=[("A", 1.5, 1.5)],
                          boundaries=square("X", "country", 0, 0, 10, 10) + WORLD,
                          series=series_rows({"r/temperature.csv": lines}))
    with pytest.raises(Exception, match="absent from the sites"):
        seasonal_gap.seasonal_gap_ranking(spark, folder).collect()


def test_country_stats_paths_agree(spark, sf001):
    from stratus.plans.country_stats import pooled_country_month_stats
    from stratus.plans.readings import load_countries, numeric_readings
    from stratus.sources import tables
    from tests.oracle import rows_equal
    r = numeric_readings(tables.series_lines(spark, sf001)).select("city", "measure", "ts", "value")
    countries, sites = load_countries(spark, sf001)
    year, month = F.year("ts"), F.month("ts")
    direct = country_stats.country_month_stats(r.join(countries, "city", "left"), year, month)
    reduced = pooled_country_month_stats(r, countries, sites, year, month)
    ok, msg = rows_equal([tuple(x) for x in direct.collect()], [tuple(x) for x in reduced.collect()])
    assert ok, msg


def test_clear_sky_in_local_time(spark, scratch):
    # Made-up cities: East in a UTC+3 zone, West in a UTC-7 zone, both clear 07-16 UTC.
    lines = ["datetime,East,West"]
    for month in (3, 4, 5):
        for day in range(1, 16):
            for h in range(24):
                cell = "sky is clear" if 7 <= h <= 16 else "mist"
                lines.append(f"2016-{month:02d}-{day:02d} {h:02d}:00:00,{cell},{cell}")
    zones = square("Asia/Jerusalem", "zone", 30, 30, 40, 35) + square("America/Phoenix", "zone", -115, 30, -110, 35)
    sites = [("East", 31.5, 35.5), ("West", 33.5, -112.5)]
    folder = write_tables(spark, f"{scratch}/d", sites=sites, boundaries=zones,
                          series=series_rows({"r/weather_description.csv": lines}))
    got = [tuple(r) for r in clear_sky.clear_sky_cities_local(spark, folder).collect()]
    # East sees 10-19 local (ten clear hours); West sees 00-09 local (three in 07-20).
    assert got == [("2016", "East")]
    assert sorted(tuple(r) for r in clear_sky.clear_sky_cities(spark, folder).collect()) == [
        ("2016", "East"), ("2016", "West")]
    lost = write_tables(spark, f"{scratch}/e", sites=sites + [("Nowhere", 0.5, 0.5)], boundaries=zones,
                        series=series_rows({"r/weather_description.csv": [
                            "datetime,Nowhere", "2016-03-01 12:00:00,sky is clear"]}))
    with pytest.raises(Exception):
        clear_sky.clear_sky_cities_local(spark, lost).collect()


def test_local_country_stats_equal_direct_aggregation(spark, sf001):
    from stratus.functions.timefuncs import DEFAULT_OFFSET_AT, shift_hours
    from stratus.plans.readings import load_geography, numeric_readings
    from stratus.sources import tables
    from tests.oracle import rows_equal
    geo, _ = load_geography(spark, sf001, DEFAULT_OFFSET_AT)
    local = (numeric_readings(tables.series_lines(spark, sf001)).join(geo, "city").where("offset_h is not null")
             .withColumn("local_ts", shift_hours("ts", F.col("offset_h"))))
    direct = country_stats.country_month_stats(local, F.year("local_ts"), F.month("local_ts"))
    reduced = country_stats.monthly_country_stats_local(spark, sf001)
    ok, msg = rows_equal([tuple(x) for x in direct.collect()], [tuple(x) for x in reduced.collect()])
    assert ok, msg


def test_a_line_that_begins_like_a_header_fails_the_load(spark, scratch):
    # The third line was corrupted on purpose for this test.
    from stratus.plans import export
    folder = write_tables(spark, f"{scratch}/d", series=series_rows({"r/temperature.csv": [
        "datetime,A", "2016-03-01 12:00:00,280", "datetime,B"]}))
    with pytest.raises(Exception):
        export.load_long_readings(spark, folder).collect()
