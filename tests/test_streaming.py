"""Streams equal their batch counterparts, survive restarts and ignore batch splits."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import clear_sky, country_stats
from stratus.sources import tables
from stratus.sources.feed import distinct_messages
from stratus.streaming import live_tables, queries as streams
from tests.builders import BASE_LANDED, feed_rows, series_rows, square, write_tables
from tests.conftest import data_root
from tests.oracle import rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory):
    """The sf0.01 feed cut into several files by landing day, for multi-batch runs."""
    src = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("sites", "boundaries", "series_lines"):
        tables.read_table(spark, src, name).write.parquet(f"{out}/{name}.parquet")
    feed = tables.feed_messages(spark, src).withColumn("_d", F.date_format("landed_at", "yyyyMMdd"))
    feed.repartition("_d").sortWithinPartitions("landed_at", "msg_id").write.partitionBy("_d") \
        .parquet(f"{out}/_by_day")
    # one file per landing day, named in landing order
    os.makedirs(f"{out}/feed_messages.parquet")
    for day in sorted(os.listdir(f"{out}/_by_day")):
        if not day.startswith("_d="):
            continue
        for i, part in enumerate(sorted(p for p in os.listdir(f"{out}/_by_day/{day}") if p.endswith(".parquet"))):
            os.link(f"{out}/_by_day/{day}/{part}", f"{out}/feed_messages.parquet/{day[3:]}-{i:03d}.parquet")
    return out


def test_landing_round_trip_and_restart(spark, sf001, scratch):
    out, ck = f"{scratch}/land", f"{scratch}/ck"
    landed = streams.land_topic_stream(spark, sf001, output=out, checkpoint=ck)
    batch = tables.feed_messages(spark, sf001).select("msg_id", "topic", "msg_key", "value")
    assert rows_equal(_rows(landed), _rows(batch))[0]
    again = streams.land_topic_stream(spark, sf001, output=out, checkpoint=ck)
    assert again.count() == batch.count()
    assert sorted(os.listdir(out)) == sorted(["_spark_metadata"] + [
        f"topic={t}" for t in ("humidity", "pressure", "temperature", "weatherforecast")])


def test_wide_line_landing(spark, sf001, scratch):
    landed = streams.land_wide_file_stream(spark, sf001, output=f"{scratch}/o", checkpoint=f"{scratch}/c")
    batch = tables.series_lines(spark, sf001).select("file_name", "line_no", "line")
    assert rows_equal(_rows(landed), _rows(batch))[0]


def test_text_files_are_restored_in_line_order(spark, scratch):
    lines = ["datetime,A", "2016-01-01 00:00:00,1", "2016-01-01 01:00:00, é", "", "datetime,A"]
    rows = series_rows({"r/temperature.csv": lines, "r/weather_description.csv": lines[:2]})
    os.makedirs(f"{scratch}/series_lines.parquet")
    batches = [rows[3:], rows[:3]]  # later lines land first
    for i, some in enumerate(batches):
        spark.createDataFrame(some, tables.SCHEMAS["series_lines"]).coalesce(1).write.parquet(f"{scratch}/{i}")
        part, = (n for n in os.listdir(f"{scratch}/{i}") if n.endswith(".parquet"))
        os.link(f"{scratch}/{i}/{part}", f"{scratch}/series_lines.parquet/{i}.parquet")
        landed = streams.land_wide_file_stream(spark, scratch, output=f"{scratch}/o", checkpoint=f"{scratch}/c",
                                               text_files=f"{scratch}/text-{i}")
    assert landed.count() == len(rows)

    def text(folder):
        return "".join(open(f"{folder}/{n}", encoding="utf-8").read() for n in sorted(os.listdir(folder)) if n.startswith("part-"))

    root = f"{scratch}/text-1"
    assert text(f"{root}/topic=temperature/region=r/file=temperature.csv") == "\n".join(lines) + "\n"
    assert text(f"{root}/topic=weatherforecast/region=r/file=weather_description.csv") == "\n".join(lines[:2]) + "\n"


def test_dedupe_is_batch_split_independent(spark, split_feed, sf001, scratch):
    one = streams.stream_dedupe_feed(spark, sf001, output=f"{scratch}/a", checkpoint=f"{scratch}/ca")
    many = streams.stream_dedupe_feed(spark, split_feed, output=f"{scratch}/b", checkpoint=f"{scratch}/cb",
                                      max_files_per_trigger=1)
    batch = distinct_messages(tables.feed_messages(spark, sf001)).select(
        "msg_id", "topic", "msg_key", "value", "landed_at")
    assert rows_equal(_rows(one), _rows(batch))[0]
    assert rows_equal(_rows(many), _rows(batch))[0]


def test_city_day_stats_across_batches(spark, split_feed, sf001, scratch):
    many = streams.stream_city_day_stats(spark, split_feed, output=f"{scratch}/b", checkpoint=f"{scratch}/cb",
                                         max_files_per_trigger=2)
    m = distinct_messages(tables.feed_messages(spark, sf001))
    from stratus.sources.feed import split_messages
    from stratus.functions.cells import cell_number
    b = split_messages(m.where(F.col("topic").isin("temperature", "humidity", "pressure"))) \
        .withColumn("v", cell_number("cell")).where(F.col("v").isNotNull()) \
        .groupBy("city", F.col("topic").alias("measure"), F.to_date("ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"), F.min("v"), F.max("v"), F.avg("v"))
    assert rows_equal(_rows(many), _rows(b))[0]
    # Days that ended more than three days before the last landing were finalised once.
    final = spark.read.parquet(f"{scratch}/b/final")
    last = tables.feed_messages(spark, sf001).agg(F.max("landed_at")).first()[0]
    assert final.count() > 0
    assert final.select("city", "measure", "day").distinct().count() == final.count()
    assert final.where(F.col("day") > F.lit((last - dt.timedelta(days=4)).date())).count() == 0
    assert rows_equal(_rows(final.drop("batch_id")),
                      _rows(b.join(final.select("city", "measure", "day"), ["city", "measure", "day"])))[0]


def test_city_day_stats_write_few_files_for_many_days(spark, scratch):
    days = [dt.datetime(2016, 1, 1) + dt.timedelta(days=d) for d in range(60)]
    feed = feed_rows([("temperature", "A", f"{d:%Y-%m-%d} 00:00:00,280.5", d.replace(tzinfo=dt.timezone.utc)) for d in days])
    write_tables(spark, f"{scratch}/t", feed=feed)
    got = streams.stream_city_day_stats(spark, f"{scratch}/t", output=f"{scratch}/o", checkpoint=f"{scratch}/c")
    assert sorted(r["day"] for r in got.collect()) == [d.date() for d in days]
    files = [n for _, _, names in os.walk(f"{scratch}/o/partials/batch_id=0") for n in names if n.endswith(".parquet")]
    assert 0 < len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stream_country_stats_equal_batch_on_feed(spark, split_feed, sf001, scratch):
    got = streams.stream_monthly_country_stats(spark, split_feed, output=f"{scratch}/o",
                                               checkpoint=f"{scratch}/c", max_files_per_trigger=3)
    # the same statistics computed in batch over the deduplicated feed
    from stratus.operators.geo import city_countries
    from stratus.sources.feed import split_messages
    from stratus.functions.cells import cell_number
    m = split_messages(distinct_messages(tables.feed_messages(spark, sf001))
                       .where(F.col("topic").isin("temperature", "humidity", "pressure"))) \
        .withColumn("value", cell_number("cell")).where(F.col("value").isNotNull()) \
        .where((F.col("topic") != "temperature") | (F.col("value") <= 350))
    countries = city_countries(tables.sites(spark, sf001), tables.boundaries(spark, sf001))
    want = country_stats.country_month_stats(m.join(countries, "city", "left"), F.year("ts"), F.month("ts"))
    ok, msg = rows_equal(_rows(got), _rows(want))
    assert ok, msg


def test_stream_clear_sky_equal_batch_on_feed(spark, split_feed, sf001, scratch):
    got = streams.stream_clear_sky_cities(spark, split_feed, output=f"{scratch}/o", checkpoint=f"{scratch}/c",
                                          max_files_per_trigger=4)
    from stratus.sources.feed import split_messages
    m = split_messages(distinct_messages(tables.feed_messages(spark, sf001))
                       .where(F.col("topic") == "weatherforecast"))
    flags = m.withColumn("clear", ((F.col("cell") == "sky is clear") & F.hour("ts").between(7, 20)).cast("int"))
    days = clear_sky.day_clear_hours(clear_sky.spring_flags(flags)).where("clear_day")
    want = clear_sky.clear_years(clear_sky.month_clear_days(days))
    assert sorted(_rows(got)) == sorted(_rows(want))


def test_parse_feed_statuses(spark, scratch):
    # made-up messages, including malformed ones
    msgs = [("temperature", "A", "2016-03-01 00:00:00,280.5"), ("temperature", "A", "2016-03-01 01:00:00,"),
            ("temperature", "A", "2016-03-01 02:00:00,NaN"), ("temperature", "A", "2016-03-01 03:00:00,abc"),
            ("temperature", "A", "yesterday,281"), ("weatherforecast", "A", "2016-03-01 00:00:00,mist"),
            ("weatherforecast", "A", "2016-03-01 01:00:00,"), ("weatherforecast", "A", "yesterday,fog")]
    folder = write_tables(spark, f"{scratch}/d", feed=feed_rows(msgs))
    out = f"{scratch}/o"
    got = {r["msg_id"]: (r["status"], r["value"], r["label"])
           for r in streams.stream_parse_feed(spark, folder, output=out, checkpoint=f"{scratch}/c").collect()}
    assert got == {1: ("ok", 280.5, None), 2: ("missing", None, None), 3: ("missing", None, None),
                   4: ("bad", None, None), 5: ("bad", None, None), 6: ("ok", None, "mist"),
                   7: ("missing", None, None), 8: ("ok", None, "fog")}
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_first_delivery_and_alerts(spark, scratch):
    t0 = BASE_LANDED
    msgs = [("temperature", "A", "2016-03-01 00:00:00,285123", t0),
            ("temperature", "A", "2016-03-01 00:00:00,285123", t0 + dt.timedelta(hours=2)),
            ("humidity", "A", "2016-03-01 00:00:00,101", t0 + dt.timedelta(hours=3)),
            ("pressure", "A", "2016-03-01 00:00:00,1013", t0 + dt.timedelta(hours=4))]
    folder = write_tables(spark, f"{scratch}/d", feed=feed_rows(msgs))
    alerts = streams.stream_out_of_range_alerts(spark, folder, output=f"{scratch}/o", checkpoint=f"{scratch}/c")
    got = sorted((r["msg_id"], r["measure"], r["raw"], r["repaired"]) for r in alerts.collect())
    assert got[0][:3] == (1, "temperature", "285123") and got[0][3] == pytest.approx(285.123)
    assert got[1] == (3, "humidity", "101", None)
    assert len(got) == 2


def test_latest_reading_and_late_arrivals(spark, scratch):
    t0 = BASE_LANDED
    msgs = [("temperature", "A", "2016-01-01 05:00:00,280", t0 + dt.timedelta(hours=5, minutes=1)),
            ("temperature", "A", "2016-01-01 03:00:00,279", t0 + dt.timedelta(hours=7)),
            ("temperature", "A", "2016-01-01 05:00:00,281", t0 + dt.timedelta(hours=5, minutes=2)),
            ("weatherforecast", "A", "2016-01-01 04:00:00,mist", t0 + dt.timedelta(hours=4))]
    folder = write_tables(spark, f"{scratch}/d", feed=feed_rows(msgs))
    latest = {(r["city"], r["measure"]): (r["value"], r["label"]) for r in
              live_tables.stream_latest_reading(spark, folder, output=f"{scratch}/o", checkpoint=f"{scratch}/c").collect()}
    assert latest == {("A", "temperature"): (281.0, None), ("A", "weather_description"): (None, "mist")}
    late = streams.stream_late_arrivals(spark, folder, output=f"{scratch}/l", checkpoint=f"{scratch}/lc")
    assert [(r["msg_id"], r["delay_s"]) for r in late.collect()] == [(2, 4 * 3600)]


def test_hourly_counts_hold_closed_and_open_windows(spark, scratch):
    t0 = BASE_LANDED
    msgs = [("temperature", "A", "x,1", t0 + dt.timedelta(minutes=5)),
            ("temperature", "B", "x,1", t0 + dt.timedelta(minutes=10)),
            ("temperature", "A", "x,2", t0 + dt.timedelta(minutes=20)),
            ("temperature", "A", "x,3", t0 + dt.timedelta(hours=1, minutes=5)),
            ("humidity", "A", "x,3", t0 + dt.timedelta(hours=2, minutes=5))]
    folder = write_tables(spark, f"{scratch}/d", feed=feed_rows(msgs))
    got = sorted(tuple(r) for r in streams.stream_hourly_message_counts(
        spark, folder, output=f"{scratch}/o", checkpoint=f"{scratch}/c", max_files_per_trigger=1).collect())
    assert [r[1:] for r in got] == [("temperature", 3, 2), ("temperature", 1, 1), ("humidity", 1, 1)]
    # A later message for the window that is still open changes its one row.
    more = [("humidity", "B", "x,4", t0 + dt.timedelta(hours=2, minutes=30))]
    rows = [(len(msgs) + 1, *r[1:]) for r in feed_rows(more)]
    spark.createDataFrame(rows, tables.SCHEMAS["feed_messages"]).write.mode("append").parquet(f"{folder}/feed_messages.parquet")
    again = sorted(tuple(r) for r in streams.stream_hourly_message_counts(
        spark, folder, output=f"{scratch}/o", checkpoint=f"{scratch}/c").collect())
    assert [r[1:] for r in again] == [("temperature", 3, 2), ("temperature", 1, 1), ("humidity", 2, 2)]


def test_hourly_counts_equal_batch(spark, split_feed, sf001, scratch):
    got = streams.stream_hourly_message_counts(spark, split_feed, output=f"{scratch}/o",
                                               checkpoint=f"{scratch}/c", max_files_per_trigger=4)
    feed = tables.feed_messages(spark, sf001)
    want = feed.groupBy(F.window("landed_at", "1 hour"), "topic").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("msg_key").alias("n_keys")) \
        .select(F.col("window.start").alias("window_start"), "topic", "n_messages", "n_keys")
    ok, msg = rows_equal(_rows(got), _rows(want))
    assert ok, msg


def test_stream_gap_ranking_equals_batch_on_feed(spark, split_feed, sf001, scratch):
    from stratus.plans import feed_batch
    got = streams.stream_seasonal_gap_ranking(spark, split_feed, output=f"{scratch}/o",
                                              checkpoint=f"{scratch}/c", max_files_per_trigger=3)
    want = feed_batch.seasonal_gap_ranking_feed(spark, sf001)
    ok, msg = rows_equal(_rows(got), _rows(want))
    assert ok, msg
    assert want.count() > 0


def test_seasonal_gap_stream_fails_on_unknown_city(spark, scratch):
    msgs = [("temperature", "Nowhere", "2016-07-01 12:00:00,290")]
    folder = write_tables(spark, f"{scratch}/d", feed=feed_rows(msgs), sites=[("A", 1.0, 1.0)],
                          boundaries=square("X", "country", 0, 0, 5, 5) + square("UTC", "zone", 0, 0, 5, 5))
    with pytest.raises(Exception):
        streams.stream_seasonal_gap_ranking(spark, folder, output=f"{scratch}/o", checkpoint=f"{scratch}/c")


def test_publish_documents_once_per_file(spark, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    with open(f"{inbox}/a.json", "w") as f:
        f.write('{"year":"2016","city":"A"}\n{"year":"2017","city":"B"}\n')
    open(f"{inbox}/empty.json", "w").close()
    root, ck = f"{scratch}/docs", f"{scratch}/ck"
    docs = streams.publish_result_documents(spark, inbox, root, checkpoint=ck, run_ts="2019-05-31 00:00:00")
    got = {os.path.basename(r["file_path"]): (r["n_rows"], r["result_json"]) for r in docs.collect()}
    assert got == {"a.json": (2, '[{"year":"2016","city":"A"},{"year":"2017","city":"B"}]'),
                   "empty.json": (0, "[]")}
    again = streams.publish_result_documents(spark, inbox, root, checkpoint=ck, run_ts="2019-05-31 00:00:00")
    assert again.count() == 2
    assert os.path.isdir(f"{root}/db/query2")


def test_country_stats_stream_keeps_cities_without_a_country(spark, scratch):
    # Made-up readings: A lies in a country, Sea outside all, Gone isn't among the sites.
    msgs = [("temperature", c, f"2016-01-0{d} 12:00:00,{v}", BASE_LANDED + dt.timedelta(minutes=d))
            for c, d, v in (("A", 1, 280), ("Sea", 1, 282), ("Gone", 2, 284))]
    folder = write_tables(spark, f"{scratch}/d", feed=feed_rows(msgs), sites=[("A", 1.0, 1.0), ("Sea", 50.0, 50.0)],
                          boundaries=square("X", "country", 0, 0, 5, 5))
    got = {tuple(r) for r in streams.stream_monthly_country_stats(
        spark, folder, output=f"{scratch}/o", checkpoint=f"{scratch}/c", max_files_per_trigger=1).collect()}
    assert got == {("X", "2016", "01", "Temperature", 280.0, 0.0, 280.0, 280.0),
                   (None, "2016", "01", "Temperature", 283.0, 1.0, 284.0, 282.0)}
