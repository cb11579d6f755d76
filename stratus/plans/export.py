"""Exports: result documents, JSON round trips, long tables and wide files."""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import NUMERIC_MEASURES, cell_label, cell_number
from stratus.plans.clear_sky import clear_sky_cities
from stratus.plans.country_stats import monthly_country_stats
from stratus.plans.readings import FEED_SQL, SITE_GEOGRAPHY_SQL, WIDE_CELLS_SQL, with_ctes
from stratus.plans.seasonal_gap import seasonal_gap_ranking
from stratus.session import checkpoint_root, scratch_dir
from stratus.sources import tables
from stratus.sources.documents import append_document, read_documents, result_document
from stratus.sources.feed import distinct_messages, split_messages
from stratus.sources.sinks import read_json_result, write_json_result
from stratus.sources.wide import wide_cells

STATS_SCHEMA = ("country string, year string, month string, measurementType string, "
                "mean double, stdDev double, max double, min double")


def export_result_document(spark: SparkSession, data_dir: str, *, run_ts: str | _dt.datetime | None = None,
                           root: str | None = None, db: str = "db", collection: str = "query2") -> DataFrame:
    """Store the monthly country statistics as one timestamped document; returns it."""
    doc = result_document(monthly_country_stats(spark, data_dir), ["country", "year", "month", "measurementType"], run_ts)
    return store_document(doc, root, db, collection)


def export_clear_sky_document(spark: SparkSession, data_dir: str, *, run_ts: str | _dt.datetime | None = None,
                              root: str | None = None, db: str = "db", collection: str = "query1") -> DataFrame:
    """Store the clear-spring cities as one timestamped document; returns it."""
    return store_document(result_document(clear_sky_cities(spark, data_dir), ["year", "city"], run_ts), root, db, collection)


def export_gap_document(spark: SparkSession, data_dir: str, *, run_ts: str | _dt.datetime | None = None,
                        root: str | None = None, db: str = "db", collection: str = "query3") -> DataFrame:
    """Store the seasonal gap ranking as one timestamped document; returns it."""
    doc = result_document(seasonal_gap_ranking(spark, data_dir), ["year", "nation_city"], run_ts)
    return store_document(doc, root, db, collection)


def store_document(doc: DataFrame, root: str | None, db: str, collection: str) -> DataFrame:
    """Append a document to <root>/<db>/<collection> and return it.

    Without ``root``, a new folder under the session's checkpoint root is used.
    The document is computed once: what is appended and returned is read from
    an intermediate file.
    """
    spark = doc.sparkSession
    computed = scratch_dir(spark, "document")
    doc.write.parquet(computed)
    stored = spark.read.schema(doc.schema).parquet(computed)
    append_document(stored, root or scratch_dir(spark, "documents"), db, collection)
    return stored


def compare_stored_results(spark: SparkSession, data_dir: str, *, root: str | None = None, db: str = "db",
                           collection: str = "query2", fmt: str = "json", hours: int = 24) -> DataFrame:
    """What the lines of the last ``hours`` changed in the monthly country statistics.

    Two runs, as of that long before the last landing and as of the last
    landing, are appended to the collection as documents stamped with these
    times, and compared as read back from it. A group that only one of them
    has shows nulls for the other. If the collection already holds a run of the
    same time, the rows of either are the same unless older lines were added
    since; then give a new collection.
    """
    keys = ["country", "year", "month", "measurementType"]
    root = root or scratch_dir(spark, "documents")
    last = F.max("landed_at")
    times = tables.series_lines(spark, data_dir).agg(
        (last - F.make_dt_interval(F.lit(0), F.lit(hours))).cast("string").alias("before"), last.cast("string").alias("after")).first()
    stamps = {}
    for run, until in times.asDict().items():
        stats = monthly_country_stats(spark, data_dir, landed_until=F.lit(until).cast("timestamp"))
        stamps[run] = until and until[:19]
        doc = result_document(stats, keys, stamps[run] or "never")
        append_document(doc, root, db, collection, fmt)
    stored = read_documents(spark, root, db, collection, doc.schema, fmt)
    rows = stored.select("query_timestamp", F.explode("result").alias("row")).select("query_timestamp", "row.*")
    of = lambda run, column: F.max(F.when(F.col("query_timestamp") == F.lit(stamps[run]), F.col(column))).alias(f"{column}_{run}")
    return rows.where(F.col("query_timestamp").isin(list(stamps.values()))).groupBy(*keys).agg(
        *(of(run, column) for column in ("mean", "stdDev") for run in ("before", "after")))


# Reference SQL (DuckDB) of compare_stored_results.
COMPARE_STORED_RESULTS_SQL = with_ctes(WIDE_CELLS_SQL, SITE_GEOGRAPHY_SQL, """
known AS (
  SELECT country, CAST(year(ts) AS VARCHAR) AS year, lpad(CAST(month(ts) AS VARCHAR), 2, '0') AS month,
         upper(measure[1]) || measure[2:] AS measurementType, value,
         landed_at <= (SELECT max(landed_at) FROM series_lines) - INTERVAL 24 HOURS AS early
  FROM readings LEFT JOIN site_country USING (city)
)""") + """
SELECT country, year, month, measurementType,
       avg(value) FILTER (early) AS mean_before, avg(value) AS mean_after,
       stddev_pop(value) FILTER (early) AS stdDev_before, stddev_pop(value) AS stdDev_after
FROM known GROUP BY ALL
"""


def read_back_results(spark: SparkSession, data_dir: str, *, path: str | None = None) -> DataFrame:
    """Write the monthly country statistics as JSON lines to a new folder and read them back.

    The folder must not exist (the write fails otherwise); by default a new
    folder under the session's checkpoint root is used.
    """
    target = path or scratch_dir(spark, "read-back")
    write_json_result(monthly_country_stats(spark, data_dir), target)
    return read_json_result(spark, target, STATS_SCHEMA)


def load_long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide file as one long typed table: one row per data line and header city."""
    c = wide_cells(tables.series_lines(spark, data_dir))
    numeric = F.col("measure").isin(list(NUMERIC_MEASURES))
    return c.select(
        "file_name", "line_no", "measure", "city", "ts",
        F.when(numeric, cell_number("cell")).alias("value"),
        F.when(~numeric, cell_label("cell")).alias("label"))


def write_long_readings(long: DataFrame, path: str) -> None:
    """Write long readings as Parquet partitioned by measure and year, replacing an earlier run.

    Rebalancing lets Spark write a large year with many tasks.
    """
    (long.withColumn("year", F.year("ts"))
     .hint("rebalance", "measure", "year")
     .write.mode("overwrite").partitionBy("measure", "year").parquet(path))


def feed_to_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long cells (measure, datetime text, city, cell) of wide files rebuilt from the feed.

    Re-deliveries count once; for a city, measure and datetime with several
    cells, the message landed last wins (larger msg_id on ties).
    """
    m = split_messages(distinct_messages(tables.feed_messages(spark, data_dir)), strict=False)
    last = F.max_by(F.col("cell"), F.struct("landed_at", "msg_id"))
    return m.groupBy("measure", F.col("dt_text").alias("datetime"), "city").agg(last.alias("cell"))


def write_feed_wide_files(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the feed as one wide CSV per measure: header 'datetime' then cities ascending."""
    cells = feed_to_wide_files(spark, data_dir)
    header = cells.groupBy("measure").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    write_wide_files(cells, header, path, ["measure"])


def write_wide_files(cells: DataFrame, header: DataFrame, path: str, keys: list[str]) -> None:
    """Write one wide CSV per value of ``keys``.

    ``header`` holds one row per file: the ``keys`` and ``cities``, the
    header's city names in column order. ``cells`` holds the ``keys``,
    ``datetime`` (text), ``city`` and ``cell`` (text; null or absent is
    written empty), at most one per file, datetime and city; when it
    carries ``position`` (1 for the first header city) cells are placed by
    position, otherwise by city name.

    Each file is a folder ``<key>=<value>/...`` of part files that, read in
    name order, give the header line and then one line per datetime in
    ascending order. A line is assembled from its own cells and the
    header's width, so no datetime is paired with every city by a join;
    lines are range-partitioned, so no single task writes a whole file.
    """
    hdr = header.select(*keys, "cities")
    if "position" not in cells.columns:
        names = hdr.select(*keys, F.posexplode("cities").alias("_pos", "city"))
        cells = cells.join(names, [*keys, "city"]) \
            .withColumn("position", F.col("_pos") + 1)
    rows = cells.groupBy(*keys, "datetime").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("position").cast("int"), F.col("cell"))))
        .alias("_m"))
    width = F.size("cities")
    slots = F.when(width > 0, F.sequence(F.lit(1), width)).otherwise(F.array().cast("array<int>"))
    line = F.concat_ws(",", F.col("datetime"), F.array_join(
        F.transform(slots, lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(""))), ","))
    data = rows.join(hdr, keys).select(*keys, F.col("datetime").alias("_k"), line.alias("line"))
    head = hdr.select(*keys, F.lit("").alias("_k"),
                      F.concat_ws(",", F.lit("datetime"), F.array_join("cities", ",")).alias("line"))
    (head.unionByName(data)
     .repartitionByRange(*keys, "_k")
     .sortWithinPartitions(*keys, "_k")
     .select(*keys, "line")
     .write.mode("errorifexists").partitionBy(*keys).text(path))


def reading_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from wide-file cells and feed messages, each with its landing time and id."""
    c = wide_cells(tables.series_lines(spark, data_dir))
    numeric = F.col("measure").isin(list(NUMERIC_MEASURES))
    files = c.select("city", "measure", "ts",
                     F.when(numeric, cell_number("cell")).alias("value"),
                     F.when(~numeric, cell_label("cell")).alias("label"),
                     F.lit("file").alias("source"), "landed_at", F.col("line_id").alias("reading_id"))
    m = split_messages(tables.feed_messages(spark, data_dir))
    mnum = F.col("measure").isin(list(NUMERIC_MEASURES))
    feed = m.select("city", "measure", "ts",
                    F.when(mnum, cell_number("cell")).alias("value"),
                    F.when(~mnum, cell_label("cell")).alias("label"),
                    F.lit("feed").alias("source"), "landed_at", F.col("msg_id").alias("reading_id"))
    return files.unionByName(feed)


READING_COLUMNS = ("city", "measure", "ts", "value", "label", "source", "landed_at")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per city, measure and ts keep the reading landed last (feed before file on ties, then larger id)."""
    r = readings.where(F.col("value").isNotNull() | F.col("label").isNotNull())
    # What decides comes first, so that the largest struct is the reading itself and nothing is carried twice.
    best = F.max(F.struct("landed_at", (F.col("source") == "feed").alias("feed"), "reading_id", "value", "label"))
    return r.groupBy("city", "measure", "ts").agg(best.alias("b")).select(
        "city", "measure", "ts", "b.value", "b.label", F.when(F.col("b.feed"), "feed").otherwise("file").alias("source"),
        "b.landed_at", "b.reading_id")


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per city, measure and hour from wide files and feed messages."""
    return latest_readings(reading_candidates(spark, data_dir)).select(*READING_COLUMNS)


LATEST_TABLE_SCHEMA = ("city string, ts timestamp_ntz, value double, label string, source string, "
                       "landed_at timestamp, reading_id bigint, measure string, month date")


def merge_latest_readings(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge readings into the keyed Parquet table at ``table_path``; return the table.

    ``updates`` has the reading columns plus ``reading_id``. The table is
    partitioned by measure and month of ``ts``; a merge lists the partitions
    its input touches (one row per measure and month), reads only those
    (a partition filter), keeps the latest reading per key and replaces
    just those partitions (dynamic partition overwrite). Applying
    the same input twice changes nothing. The merged rows are checkpointed
    before writing, so the write never reads the files it replaces.
    """
    month = F.trunc(F.to_date("ts"), "month")
    incoming = updates.select(*READING_COLUMNS, "reading_id")
    # The partitions the input touches: at most one row per measure and month.
    touched = incoming.select("measure", month.alias("month")).distinct().collect()
    cond = F.lit(False)
    for row in touched:
        cond = cond | ((F.col("measure") == F.lit(row["measure"])) & (F.col("month") == F.lit(row["month"])))
    try:
        current = spark.read.schema(LATEST_TABLE_SCHEMA).parquet(table_path).where(cond)
        incoming = current.select(*READING_COLUMNS, "reading_id").unionByName(incoming)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    checkpoint_root(spark)
    merged = latest_readings(incoming).withColumn("month", month).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("measure", "month").parquet(table_path)
    return spark.read.schema(LATEST_TABLE_SCHEMA).parquet(table_path) \
        .select(*READING_COLUMNS, "reading_id")


# Reference SQL (DuckDB) of load_long_readings.
LOAD_LONG_READINGS_SQL = with_ctes(WIDE_CELLS_SQL) + """
SELECT file_name, line_no, measure, city, ts,
       CASE WHEN measure IN ('temperature', 'humidity', 'pressure') AND cell NOT IN ('', 'NaN')
            THEN CAST(cell AS DOUBLE) END AS value,
       CASE WHEN measure NOT IN ('temperature', 'humidity', 'pressure') AND cell <> '' THEN cell END AS label
FROM wide_cells
"""

# Reference SQL (DuckDB) of feed_to_wide_files.
FEED_TO_WIDE_FILES_SQL = with_ctes(FEED_SQL) + """
SELECT measure, split_part(value, ',', 1) AS datetime, city, arg_max(cell, (landed_at, msg_id)) AS cell
FROM (SELECT f.*, d.value FROM feed_split f JOIN feed_distinct d USING (msg_id))
GROUP BY measure, split_part(value, ',', 1), city
"""

# Reference SQL (DuckDB) of upsert_latest_readings.
UPSERT_LATEST_READINGS_SQL = with_ctes(WIDE_CELLS_SQL, """
cand AS (
  SELECT city, measure, ts,
         CASE WHEN measure IN ('temperature', 'humidity', 'pressure') AND cell NOT IN ('', 'NaN')
              THEN CAST(cell AS DOUBLE) END AS value,
         CASE WHEN measure NOT IN ('temperature', 'humidity', 'pressure') AND cell <> '' THEN cell END AS label,
         'file' AS source, landed_at, line_id AS rid
  FROM wide_cells
  UNION ALL
  SELECT msg_key, CASE WHEN topic = 'weatherforecast' THEN 'weather_description' ELSE topic END,
         CAST(strptime(split_part(value, ',', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP),
         CASE WHEN topic <> 'weatherforecast' AND substr(value, instr(value, ',') + 1) NOT IN ('', 'NaN')
              THEN CAST(substr(value, instr(value, ',') + 1) AS DOUBLE) END,
         CASE WHEN topic = 'weatherforecast' AND substr(value, instr(value, ',') + 1) <> ''
              THEN substr(value, instr(value, ',') + 1) END,
         'feed', landed_at, msg_id
  FROM feed_messages
)""") + """
SELECT city, measure, ts, value, label, source, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city, measure, ts
                               ORDER BY landed_at DESC, source = 'feed' DESC, rid DESC) AS r
  FROM cand WHERE value IS NOT NULL OR label IS NOT NULL)
WHERE r = 1
"""
