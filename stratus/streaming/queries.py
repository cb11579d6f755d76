"""Streaming queries over the live feed and the landed wide-file lines.

Every query function builds its stream from a data folder, drains what is
available (``trigger(availableNow=True)``) with a checkpoint, and returns
the stream's output read back as a batch DataFrame. ``output`` and
``checkpoint`` default to new folders under the session's checkpoint root;
passing the same ones again resumes the stream where it stopped, adding
and losing nothing.
"""

from __future__ import annotations

import datetime as _dt
import fnmatch
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import (CLEAR_LABEL, NUMERIC_MEASURES,
                                     cell_label, cell_number, is_missing,
                                     measure_limit, rescaled)
from stratus.functions.timefuncs import (DEFAULT_OFFSET_AT, epoch_seconds, shift_hours,
                                         try_parse_ts)
from stratus.operators.geo import city_countries, site_geography
from stratus.operators.joins import bounded_broadcast
from stratus.plans.clear_sky import clear_years, month_clear_days
from stratus.plans.country_stats import merge_moments, partial_moments
from stratus.plans.seasonal_gap import (SUMMER_MONTHS, WINTER_MONTHS, YEARS, known_or_fail,
                                         rank_gaps)
from stratus.session import scratch_dir
from stratus.sources import tables
from stratus.sources.documents import run_timestamp
from stratus.sources.feed import split_messages, value_cell
from stratus.sources.wide import file_base_name, file_region
from stratus.streaming.dedupe import FIRST_DELIVERY_SCHEMA, add_first_deliveries, distinct_readings
from stratus.streaming.keyed_table import KeyedTable
from stratus.streaming.runner import batch_partials, drain, read_or_empty, stream_paths
from stratus.streaming.sources import table_stream


def _feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, data_dir, tables.FEED_MESSAGES, max_files_per_trigger)


def _distinct_of(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """The readings of some topics without re-deliveries; other topics take no place in the state."""
    return distinct_readings(messages.where(F.col("topic").isin(list(topics))))


# ---------------------------------------------------------------- landing

def land_topic_stream(spark: SparkSession, data_dir: str, *, output: str | None = None,
                      checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every raw feed message, unchanged, to Parquet files under one folder per topic."""
    out, ck = stream_paths(spark, "land-topics", output, checkpoint)
    s = _feed(spark, data_dir, max_files_per_trigger)
    drain(s.writeStream.format("parquet").partitionBy("topic"), ck, out)
    schema = "msg_id bigint, msg_key string, value string, landed_at timestamp, topic string"
    return read_or_empty(spark, out, schema).select("msg_id", "topic", "msg_key", "value")


def land_topics_as_text(spark: SparkSession, data_dir: str, *, output: str | None = None,
                        checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the raw value of every message of all live topics, that of the
    city file included, to plain text files in one folder per topic.

    Returns the landed lines. A value with line breaks inside gives several.
    """
    out, ck = stream_paths(spark, "land-text", output, checkpoint)
    feed, cities = (table_stream(spark, data_dir, name, max_files_per_trigger).select("topic", "value")
                    for name in (tables.FEED_MESSAGES, tables.CITYATT_MESSAGES))
    drain(feed.unionByName(cities).writeStream.format("text").partitionBy("topic"), ck, out)
    try:
        # Only line feeds end a line: a carriage return is part of its value.
        return spark.read.schema("value string, topic string").option("lineSep", "\n").text(out).select("topic", "value")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "topic string, value string")


LANDED_TEXT_SQL = """
SELECT topic, value FROM feed_messages UNION ALL SELECT topic, value FROM cityatt_messages
"""


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write landed lines as the text files they came from, to a new folder.

    A file is the folder ``topic=<topic>/region=<folder>/file=<name>``: its part
    files in name order hold the lines in order of their number. Lines are range-partitioned,
    so a long file is written by several tasks.
    """
    keys = ["topic", "region", "file"]
    (lines.select("topic", file_region().alias("region"), file_base_name().alias("file"), "line_no", "line")
     .repartitionByRange(*keys, "line_no").sortWithinPartitions(*keys, "line_no")
     .select(*keys, "line").write.mode("errorifexists").partitionBy(*keys).text(path))


def land_wide_file_stream(spark: SparkSession, data_dir: str, *, output: str | None = None,
                          checkpoint: str | None = None, text_files: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land wide-file lines, unchanged, under one folder per topic, and restore their text files.

    Lines may arrive in any order, so the stream appends them with their
    numbers; once it has drained, all files landed so far are written in line
    order to the new folder ``text_files``. Returns the landed lines.
    """
    out, ck = stream_paths(spark, "land-lines", output, checkpoint)
    s = table_stream(spark, data_dir, tables.SERIES_LINES, max_files_per_trigger)
    drain(s.writeStream.format("parquet").partitionBy("topic"), ck, out)
    schema = ("line_id bigint, file_name string, line_no int, line string, "
              "landed_at timestamp, topic string")
    landed = read_or_empty(spark, out, schema)
    write_text_files(landed, text_files or scratch_dir(spark, "wide-text-files"))
    return landed.select("file_name", "line_no", "line")


# ---------------------------------------------------------------- stateless

def parsed_messages(messages: DataFrame) -> DataFrame:
    """msg_id, city, measure, ts, value, label and status ('ok', 'missing' or 'bad') per message."""
    m = split_messages(messages, strict=False).withColumn("ts", try_parse_ts(F.col("dt_text")))
    numeric = F.col("measure").isin(list(NUMERIC_MEASURES))
    number = F.when(numeric & ~is_missing("cell"), F.col("cell").try_cast("double"))
    status = (F.when(numeric & F.col("ts").isNull(), "bad")
              .when(numeric & is_missing("cell"), "missing")
              .when(numeric & number.isNull(), "bad")
              .when(~numeric & (F.col("cell").isNull() | (F.col("cell") == "")), "missing")
              .otherwise("ok"))
    return m.select("msg_id", "city", "measure", "ts",
                    F.when(status == "ok", number).alias("value"),
                    F.when(~numeric, cell_label("cell")).alias("label"),
                    status.alias("status"))


PARSED_SCHEMA = ("msg_id bigint, city string, measure string, ts timestamp_ntz, value double, "
                 "label string, status string")


def stream_parse_feed(spark: SparkSession, data_dir: str, *, output: str | None = None,
                      checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every live message into a typed reading with a status; 'bad' ones also go to a quarantine."""
    out, ck = stream_paths(spark, "parse-feed", output, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        parsed.write.mode("overwrite").parquet(f"{out}/parsed/batch_id={batch_id}")
        parsed.where(F.col("status") == "bad").write.mode("overwrite") \
            .parquet(f"{out}/quarantine/batch_id={batch_id}")
        parsed.unpersist()

    s = parsed_messages(_feed(spark, data_dir, max_files_per_trigger))
    drain(s.writeStream.foreachBatch(write), ck)
    return read_or_empty(spark, f"{out}/parsed", PARSED_SCHEMA + ", batch_id int").drop("batch_id")


def late_messages(messages: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """Messages landing more than ``max_delay_s`` after the hour they report."""
    m = split_messages(messages, strict=False).withColumn("ts", try_parse_ts(F.col("dt_text")))
    micros = F.unix_micros("landed_at") - epoch_seconds("ts") * F.lit(1_000_000)
    delay = (F.signum(micros) * F.floor(F.abs(micros) / F.lit(1_000_000))).cast("bigint")
    return m.where(F.col("ts").isNotNull()).withColumn("delay_s", delay) \
        .where(F.col("delay_s") > max_delay_s) \
        .select("msg_id", "topic", "msg_key", "ts", "delay_s")


def stream_late_arrivals(spark: SparkSession, data_dir: str, *, output: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag messages landing more than one hour after the hour they report."""
    out, ck = stream_paths(spark, "late-arrivals", output, checkpoint)
    drain(late_messages(_feed(spark, data_dir, max_files_per_trigger)).writeStream.format("parquet"), ck, out)
    return read_or_empty(spark, out, "msg_id bigint, topic string, msg_key string, "
                                     "ts timestamp_ntz, delay_s bigint")


# ---------------------------------------------------------------- first deliveries

def stream_dedupe_feed(spark: SparkSession, data_dir: str, *, output: str | None = None,
                       checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feed without re-deliveries: the earliest delivery of every message."""
    out, ck = stream_paths(spark, "dedupe-feed", output, checkpoint)
    return _first_deliveries(_feed(spark, data_dir, max_files_per_trigger), out, ck)


def _first_deliveries(messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    table = KeyedTable(messages.sparkSession, out, FIRST_DELIVERY_SCHEMA)
    drain(messages.writeStream.foreachBatch(lambda batch, batch_id: add_first_deliveries(table, batch, batch_id)), checkpoint)
    return table.read().drop("part")


def out_of_range() -> Column:
    """Whether a message's reading is above its measure's limit."""
    x = F.when(~is_missing(value_cell()), value_cell().try_cast("double"))
    return F.col("topic").isin(list(NUMERIC_MEASURES)) & (x > measure_limit("topic"))


def stream_out_of_range_alerts(spark: SparkSession, data_dir: str, *, output: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """An alert per live reading above its measure's limit, with the value the
    repair rule would give (re-deliveries alert once)."""
    out, ck = stream_paths(spark, "range-alerts", output, checkpoint)
    feed = _feed(spark, data_dir, max_files_per_trigger)
    first = split_messages(_first_deliveries(feed.where(out_of_range()), out, ck), strict=False)
    x = F.col("cell").try_cast("double")
    return first.select("msg_id", "city", F.col("topic").alias("measure"), try_parse_ts(F.col("dt_text")).alias("ts"),
                        F.col("cell").alias("raw"), F.when(x >= 1000, rescaled(x)).alias("repaired"))


# ---------------------------------------------------------------- windows

WINDOW_KEYS = "window_start timestamp, topic string, msg_key string, n bigint, batch_id int"
WINDOW_COUNTS = "window_start timestamp, topic string, n_messages bigint, n_keys bigint"


def _window_counts(partials: DataFrame) -> DataFrame:
    """Messages and distinct keys per window and topic; a key's counts are added up first,
    so no row ever holds all keys of a window."""
    per_key = partials.groupBy("window_start", "topic", "msg_key").agg(F.sum("n").alias("n"))
    return per_key.groupBy("window_start", "topic").agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_keys"))


def stream_hourly_message_counts(spark: SparkSession, data_dir: str, *, output: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages and distinct keys per topic in one-hour tumbling windows of landing time.

    Every micro-batch writes its counts per window, topic and key, and the
    latest landing time. Messages land in order, so a window is closed once a
    message has landed after it; the batch that closes it writes its row once
    to ``<output>/final``. The result adds the windows that are still open,
    with their counts so far.
    """
    out, ck = stream_paths(spark, "hourly-counts", output, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        b.groupBy(F.date_trunc("hour", "landed_at").alias("window_start"), "topic", "msg_key").agg(
            F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}")
        b.agg(F.date_trunc("hour", F.max("landed_at")).alias("open_from")).write.mode("overwrite") \
            .parquet(f"{out}/progress/batch_id={batch_id}")
        b.unpersist()
        closed = _partials().where((F.col("batch_id") <= batch_id) & (F.col("window_start") < _open_from(batch_id)))
        before = _open_from(batch_id - 1)
        _window_counts(closed.where(before.isNull() | (F.col("window_start") >= before))) \
            .write.mode("overwrite").parquet(f"{out}/final/batch_id={batch_id}")

    def _partials() -> DataFrame:
        return read_or_empty(spark, f"{out}/partials", WINDOW_KEYS)

    def _open_from(batch_id: int | None = None) -> Column:
        """The first window that was still open after a batch (by default the last one)."""
        progress = read_or_empty(spark, f"{out}/progress", "open_from timestamp, batch_id int")
        if batch_id is not None:
            progress = progress.where(F.col("batch_id") <= batch_id)
        return F.lit(progress.agg(F.max("open_from").cast("string")).first()[0]).cast("timestamp")

    drain(_feed(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(write), ck)
    final = read_or_empty(spark, f"{out}/final", WINDOW_COUNTS + ", batch_id int").drop("batch_id")
    return final.unionByName(_window_counts(_partials().where(F.col("window_start") >= _open_from())))


# ---------------------------------------------------------------- daily and monthly tables

# Feed messages land at most this many days after the hour they report.
MAX_LATENESS_DAYS = 3

DAY_STATS_PARTIAL = ("city string, measure string, n bigint, s double, min double, max double, "
                     "day date, batch_id int")
DAY_STATS_SCHEMA = "city string, measure string, day date, n bigint, min double, max double, mean double"


def _day_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("city", "measure", "day").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        (F.sum("s") / F.sum("n")).alias("mean"))


def stream_city_day_stats(spark: SparkSession, data_dir: str, *, output: str | None = None,
                          checkpoint: str | None = None, lateness_days: int = MAX_LATENESS_DAYS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily count, min, max and mean per city and numeric measure, late messages included.

    Re-deliveries are dropped with bounded state (the 6-hour redelivery
    window). Every micro-batch writes its partial aggregates to a few files,
    whatever number of days it spans, and its latest landing time. A day is
    final once the feed has
    landed messages ``lateness_days`` after the day ends, since no message
    can still arrive for it; the batch that crosses that point writes the
    day's totals once to ``<output>/final``. The result is the final days
    plus the still open ones. A replayed batch overwrites its own folders,
    so a restart neither loses nor double counts a message.
    """
    out, ck = stream_paths(spark, "city-day-stats", output, checkpoint)
    s = split_messages(_distinct_of(_feed(spark, data_dir, max_files_per_trigger), NUMERIC_MEASURES)) \
        .withColumn("value", cell_number("cell"))
    horizon = F.date_sub(F.to_date("landed"), lateness_days + 1)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        usable = b.where(F.col("value").isNotNull())
        usable.groupBy("city", F.col("topic").alias("measure"), F.to_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"),
            F.min("value").alias("min"), F.max("value").alias("max")) \
            .write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}")
        b.agg(F.max("landed_at").alias("landed")).write.mode("overwrite") \
            .parquet(f"{out}/progress/batch_id={batch_id}")
        b.unpersist()
        progress = spark.read.schema("landed timestamp, batch_id int").parquet(f"{out}/progress") \
            .where(F.col("batch_id") <= batch_id)
        marks = progress.agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("landed"))).alias("landed_before"),
            F.max("landed").alias("landed")).first()
        if marks["landed"] is None:
            return
        bounds = spark.createDataFrame([(marks["landed_before"], marks["landed"])],
                                       "landed_before timestamp, landed timestamp").select(
            F.date_sub(F.to_date("landed_before"), lateness_days + 1).alias("lo"),
            horizon.alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is not None and hi <= lo:
            return
        partials = spark.read.schema(DAY_STATS_PARTIAL).parquet(f"{out}/partials") \
            .where((F.col("batch_id") <= batch_id) & (F.col("day") <= F.lit(hi)))
        if lo is not None:
            partials = partials.where(F.col("day") > F.lit(lo))
        _day_totals(partials).write.mode("overwrite").parquet(f"{out}/final/batch_id={batch_id}")

    drain(s.writeStream.foreachBatch(write), ck)
    final = read_or_empty(spark, f"{out}/final", DAY_STATS_SCHEMA + ", batch_id int").drop("batch_id")
    partials = read_or_empty(spark, f"{out}/partials", DAY_STATS_PARTIAL)
    open_days = _day_totals(partials).join(final.select("city", "measure", "day"),
                                           ["city", "measure", "day"], "left_anti")
    return final.unionByName(open_days)


def stream_monthly_country_stats(spark: SparkSession, data_dir: str, *, output: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly country statistics maintained over the live numeric topics.

    Each micro-batch writes per-city partial moments; the result merges them
    per country with the parallel variance formula.
    """
    out, ck = stream_paths(spark, "stream-country-stats", output, checkpoint)
    s = split_messages(_distinct_of(_feed(spark, data_dir, max_files_per_trigger), NUMERIC_MEASURES)) \
        .withColumn("value", cell_number("cell")).where(F.col("value").isNotNull()) \
        .where((F.col("topic") != "temperature") | (F.col("value") <= measure_limit("topic")))

    def partial(batch: DataFrame) -> DataFrame:
        return partial_moments(batch, "city", F.col("topic").alias("measure"),
                               F.year("ts").alias("_y"), F.month("ts").alias("_mo"))

    drain(s.writeStream.foreachBatch(batch_partials(out, partial)), ck)
    p = read_or_empty(spark, out, "city string, measure string, _y int, _mo int, _n bigint, _mean double, "
                                  "_m2 double, _min double, _max double, batch_id int")
    sites = tables.sites(spark, data_dir)
    countries = city_countries(sites, tables.boundaries(spark, data_dir))
    return merge_moments(p.join(bounded_broadcast(countries, bound=sites), "city", "left"))


def stream_clear_sky_cities(spark: SparkSession, data_dir: str, *, output: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The clear-spring cities over the live description topic.

    The stream keeps per city and date the count of clear readings (as
    batch partials); the day, month and year levels are evaluated on read.
    """
    out, ck = stream_paths(spark, "stream-clear-sky", output, checkpoint)
    s = split_messages(_distinct_of(_feed(spark, data_dir, max_files_per_trigger), ["weatherforecast"]))
    clear = (F.col("cell") == F.lit(CLEAR_LABEL)) & F.hour("ts").between(7, 20)

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("city", F.to_date("ts").alias("day")).agg(
            F.count(F.when(clear, 1)).alias("clear_hours"))

    drain(s.writeStream.foreachBatch(batch_partials(out, partial)), ck)
    p = read_or_empty(spark, out, "city string, day date, clear_hours bigint, batch_id int")
    days = p.groupBy("city", "day").agg(F.sum("clear_hours").alias("clear_hours")) \
        .withColumn("clear_day", F.col("clear_hours") >= 10).where(F.col("clear_day")) \
        .where(F.month("day").isin(3, 4, 5))
    return clear_years(month_clear_days(days))


def stream_seasonal_gap_ranking(spark: SparkSession, data_dir: str, *, output: str | None = None,
                                checkpoint: str | None = None,
                                offset_at: str | None = DEFAULT_OFFSET_AT,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The seasonal midday gap ranking over the live temperature topic.

    Readings are joined to the static city geography inside the stream;
    each micro-batch writes per city, local year and season sums and counts.
    """
    out, ck = stream_paths(spark, "stream-gap", output, checkpoint)
    sites = tables.sites(spark, data_dir)
    geo = site_geography(sites, tables.boundaries(spark, data_dir), offset_at) \
        .select("city", "country", "offset_h", F.lit(True).alias("_known"))
    s = split_messages(_distinct_of(_feed(spark, data_dir, max_files_per_trigger), ["temperature"])) \
        .withColumn("value", cell_number("cell")) \
        .where(F.col("value").isNotNull() & (F.col("value") < 1000) & F.year("ts").isin(list(YEARS)))
    j = s.join(bounded_broadcast(geo, bound=sites), "city", "left")
    j = j.withColumn("local_ts", shift_hours("ts", known_or_fail("offset_h"))) \
        .withColumn("country", known_or_fail("country"))
    m = F.month("local_ts")
    j = j.where(F.hour("local_ts").between(12, 15) & m.isin(list(SUMMER_MONTHS) + list(WINTER_MONTHS)))

    def partial(batch: DataFrame) -> DataFrame:
        mm = F.month("local_ts")
        return batch.groupBy("city", "country", F.year("local_ts").alias("year")).agg(
            F.sum(F.when(mm.isin(list(WINTER_MONTHS)), F.col("value"))).alias("ws"),
            F.count(F.when(mm.isin(list(WINTER_MONTHS)), 1)).alias("wn"),
            F.sum(F.when(mm.isin(list(SUMMER_MONTHS)), F.col("value"))).alias("ss"),
            F.count(F.when(mm.isin(list(SUMMER_MONTHS)), 1)).alias("sn"))

    drain(j.writeStream.foreachBatch(batch_partials(out, partial)), ck)
    p = read_or_empty(spark, out, "city string, country string, year int, ws double, wn bigint, "
                                  "ss double, sn bigint, batch_id int")
    g = p.groupBy("city", "country", "year").agg(
        F.try_divide(F.sum("ws"), F.sum("wn")).alias("winter"),
        F.try_divide(F.sum("ss"), F.sum("sn")).alias("summer"))
    g = g.withColumn("gap", F.coalesce(F.col("summer") - F.col("winter"), F.col("summer"), F.col("winter")))
    return rank_gaps(g)


# ---------------------------------------------------------------- documents

DOCUMENT_SCHEMA = "file_path string, query_timestamp string, n_rows bigint, result_json string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def result_file_documents(files: DataFrame, run_ts: str) -> DataFrame:
    """One document per arriving JSON-lines file (binary file rows: path and content)."""
    text = F.col("content").cast("string")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    return files.select(
        F.col("path").alias("file_path"), F.lit(run_ts).alias("query_timestamp"),
        F.size(lines).cast("bigint").alias("n_rows"),
        F.concat(F.lit("["), F.array_join(lines, ","), F.lit("]")).alias("result_json"))


def empty_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Full paths of the zero-length files under ``folder`` whose name matches ``glob``.

    Spark's file scans skip zero-length files, so a stream over the folder
    never shows their content; the folder is listed through the Hadoop
    file system instead (names only, on the Spark driver).
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and fnmatch.fnmatchcase(name, glob) \
                and not name.startswith((".", "_")):
            found.append(status.getPath().toString())
    return found


def publish_result_documents(spark: SparkSession, folder: str, root: str, *, db: str = "db",
                             collection: str = "query2", checkpoint: str | None = None,
                             run_ts: str | _dt.datetime | None = None,
                             glob: str = "*.json") -> DataFrame:
    """Store every JSON-lines result file arriving in ``folder`` as one document.

    Files are read whole (they hold aggregated results). Each micro-batch
    writes its documents to ``<root>/<db>/<collection>/batch_id=<id>``,
    replacing that folder, so a replayed batch publishes its files again in
    place instead of twice. Spark's scan never yields zero-length files, but
    their arrival still triggers a batch; the batch then adds a document
    with ``n_rows`` 0 and '[]' for every empty file not yet published by
    another batch.
    """
    target = f"{root.rstrip('/')}/{db}/{collection}"
    ck = checkpoint or scratch_dir(spark, "publish-checkpoint")
    stamp = run_timestamp(run_ts)
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").load(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = result_file_documents(batch, stamp)
        empty = empty_files(spark, folder, glob)
        if empty:
            published = read_or_empty(spark, target, DOCUMENT_SCHEMA + ", batch_id int", fmt="json") \
                .where(F.col("batch_id") != batch_id).select("file_path")
            fresh = spark.createDataFrame([(p,) for p in empty], "file_path string") \
                .join(published, "file_path", "left_anti")
            docs = docs.unionByName(fresh.select(
                "file_path", F.lit(stamp).alias("query_timestamp"),
                F.lit(0).cast("bigint").alias("n_rows"), F.lit("[]").alias("result_json")))
        docs.write.mode("overwrite").option("ignoreNullFields", "false") \
            .json(f"{target}/batch_id={batch_id}")

    drain(files.writeStream.foreachBatch(write), ck)
    return read_or_empty(spark, target, DOCUMENT_SCHEMA + ", batch_id int", fmt="json") \
        .drop("batch_id")
