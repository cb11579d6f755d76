"""Keyed tables from live topics: any batch split, late and repeated messages, restarts.

All messages are made up for the tests.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratus.sources import tables
from stratus.streaming import broker, live_tables, queries
from stratus.streaming.keyed_table import KeyedTable
from stratus.streaming.sources import table_stream
from tests.builders import BASE_LANDED, square
from tests.oracle import assert_matches, duck, rows_equal

MESSAGE = pa.schema([("msg_id", pa.int64()), ("topic", pa.string()), ("msg_key", pa.string()), ("value", pa.string()),
                     ("landed_at", pa.timestamp("us", "UTC"))])
PIECES = 5


def write_pieces(folder, name, rows, pieces):
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    for i in pieces:
        part = [pa.array(c, t) for c, t in zip(zip(*rows[i::PIECES]), MESSAGE.types)]
        pq.write_table(pa.Table.from_arrays(part, schema=MESSAGE), f"{folder}/{name}.parquet/{i}.parquet")


@pytest.fixture(scope="module")
def feed():
    """Messages in no order of landing, some sent again days later, some landed at once."""
    rng = random.Random(8)
    sent = []
    for _ in range(700):
        topic = rng.choice(["temperature", "humidity", "pressure", "weatherforecast"])
        cell = rng.choice(["mist", "sky is clear", "", "haze, dust"]) if topic == "weatherforecast" \
            else rng.choice(["NaN", "", *map(str, range(270, 290)), "500.5"])
        hour = dt.datetime(2016, 3, 1) + dt.timedelta(hours=rng.randrange(60))
        sent.append((topic, rng.choice(["A", "B ", "Ç"]), f"{hour:%Y-%m-%d %H:%M:%S},{cell}"))
    sent += rng.choices(sent, k=200)
    return [(i, *m, BASE_LANDED + dt.timedelta(hours=rng.randrange(100))) for i, m in enumerate(sent, 1)]


@pytest.fixture(scope="module")
def cities():
    values = ["City,Latitude,Longitude", "A,5,5", "A,5.5,15", "A,6,", "B ,1,1", "B ,n/a,2", "C,1", "C,1,2,3", ",1,2", "Ç,-3,40.", "D,NaN,1"]
    rng = random.Random(3)
    return [(10_000 + i, "cityatt", v.split(",")[0], v, BASE_LANDED + dt.timedelta(hours=rng.randrange(9))) for i, v in enumerate(values * 3)]


@pytest.fixture(scope="module")
def whole(feed, cities, tmp_path_factory):
    """The same messages as single files, for the reference SQL."""
    folder = str(tmp_path_factory.mktemp("whole"))
    for name, rows in (("feed_messages", feed), ("cityatt_messages", cities)):
        pq.write_table(pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), MESSAGE.types)], schema=MESSAGE),
                       f"{folder}/{name}.parquet")
    return folder


def repeat_last_batch(checkpoint):
    """Forget that the last batch was done, as when a job dies just before it says so."""
    last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")


@pytest.mark.parametrize("query, sql", [
    (live_tables.stream_hourly_observations, live_tables.HOURLY_OBSERVATIONS_SQL),
    (live_tables.stream_latest_reading, live_tables.LATEST_READING_SQL),
    (live_tables.stream_city_dimension, live_tables.CITY_DIMENSION_SQL),
    (queries.land_topics_as_text, queries.LANDED_TEXT_SQL)])
def test_any_split_and_restarts_give_one_result(spark, feed, cities, whole, scratch, query, sql):
    run = lambda: query(spark, scratch, output=f"{scratch}/o", checkpoint=f"{scratch}/c", max_files_per_trigger=1)
    for pieces in (range(3), range(3, PIECES), ()):
        write_pieces(scratch, "feed_messages", feed, pieces)
        write_pieces(scratch, "cityatt_messages", cities, pieces)
        got = run()
        repeat_last_batch(f"{scratch}/c")
    assert_matches(got, sql, whole)


def test_broken_city_rows_are_kept_apart(spark, cities, scratch):
    write_pieces(scratch, "cityatt_messages", cities, range(PIECES))
    live_tables.stream_city_dimension(spark, scratch, output=f"{scratch}/o", checkpoint=f"{scratch}/c")
    broken = spark.read.parquet(f"{scratch}/o/quarantine")
    assert sorted(r["value"] for r in broken.collect()) == sorted(3 * ["A,6,", "B ,n/a,2", "C,1", "C,1,2,3", ",1,2", "D,NaN,1"])


def test_broker_statistics_follow_the_last_coordinates(spark, feed, cities, whole, scratch):
    boundaries = spark.createDataFrame(square("West", "country", 0, 0, 10, 10) + square("East", "country", 10, 0, 20, 10),
                                       tables.SCHEMAS["boundaries"])

    def run():
        both = [table_stream(spark, scratch, n, 1) for n in ("feed_messages", "cityatt_messages")]
        stream = both[0].unionByName(both[1]).selectExpr(
            "topic", "cast(msg_key as binary) key", "cast(value as binary) value", "msg_id offset", "landed_at timestamp")
        return broker.stream_broker_country_stats(spark, stream, boundaries, output=f"{scratch}/o", checkpoint=f"{scratch}/c")

    for pieces in (range(2), range(2, PIECES), ()):
        write_pieces(scratch, "feed_messages", feed, pieces)
        write_pieces(scratch, "cityatt_messages", cities, pieces)
        got = run()
        repeat_last_batch(f"{scratch}/c")
    last = {r[0]: r[1:] for r in duck(whole).sql(live_tables.CITY_DIMENSION_SQL).fetchall()}
    inside = lambda c: next((n for n, x in (("West", 0), ("East", 10)) if c in last and 0 <= last[c][0] < 10 and x <= last[c][1] < x + 10), None)
    groups = {}
    for topic, city, value in {m[1:4] for m in feed}:
        when, cell = value.split(",", 1)
        if topic != "weatherforecast" and cell not in ("", "NaN") and not (topic == "temperature" and float(cell) > 350):
            groups.setdefault((inside(city), when[:4], when[5:7], topic.title()), []).append(float(cell))
    expected = []
    for key, v in groups.items():
        mean = sum(v) / len(v)
        expected.append((*key, mean, (sum((x - mean) ** 2 for x in v) / len(v)) ** 0.5, max(v), min(v)))
    ok, message = rows_equal([tuple(r) for r in got.collect()], expected)
    assert ok, message


def test_untouched_parts_stay_and_done_batches_change_nothing(spark, scratch):
    table = KeyedTable(spark, scratch, "k int, v int, part string")
    newest = lambda rows: rows.groupBy("k", "part").agg(F.max("v").alias("v")).select("k", "v", "part")
    rows = lambda *kv: spark.createDataFrame([(k, v, str(k % 3)) for k, v in kv], "k int, v int, part string")
    read = lambda t: sorted((r["k"], r["v"]) for r in t.read().collect())
    assert read(table) == []
    assert sorted(table.merge(rows((1, 1), (2, 1), (4, 1)), 0, newest)) == ["1", "2"]
    second_part = set(table.read(["2"]).inputFiles())
    assert table.merge(rows((1, 5)), 1, newest) == ["1"]
    assert set(table.read(["2"]).inputFiles()) == second_part
    assert KeyedTable(spark, scratch, "k int, v int, part string").merge(rows((1, 9)), 1, newest) == ["1"]
    assert table.merge(rows(), 2, newest) == []
    assert read(table) == [(1, 5), (2, 1), (4, 1)]
