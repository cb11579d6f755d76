"""Sinks: JSON results, documents, long tables, wide files, merges and line splits."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import cleaning, country_stats, export, geography
from stratus.sources.documents import append_document, result_document
from stratus.sources.sinks import write_json_result
from tests.builders import series_rows, write_tables


def test_json_result_is_one_file_and_refuses_existing_target(spark, sf0001, scratch):
    target = f"{scratch}/out"
    stats = country_stats.monthly_country_stats(spark, sf0001)
    write_json_result(stats, target)
    parts = [p for p in os.listdir(target) if p.startswith("part-")]
    assert len(parts) == 1
    with pytest.raises(Exception):
        write_json_result(stats, target)


def test_read_back_equals_written(spark, sf0001, scratch):
    back = export.read_back_results(spark, sf0001, path=f"{scratch}/rb")
    original = country_stats.monthly_country_stats(spark, sf0001)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert back.where(F.col("country").isNull()).count() == original.where(F.col("country").isNull()).count()


def test_documents_sorted_empty_and_appended(spark, scratch):
    rows = spark.createDataFrame([("2017", "B"), ("2016", "Z"), ("2016", "A")], "year string, city string")
    doc = result_document(rows, ["year", "city"], run_ts="2019-05-31 00:00:00").first()
    assert doc["query_timestamp"] == "2019-05-31 00:00:00"
    assert [tuple(r) for r in doc["result"]] == [("2016", "A"), ("2016", "Z"), ("2017", "B")]
    empty = result_document(rows.limit(0), run_ts="2019-05-31 00:00:00").first()
    assert empty["result"] == []
    root = f"{scratch}/docs"
    append_document(result_document(rows, run_ts="2019-05-31 00:00:00"), root, "db", "query1")
    append_document(result_document(rows, run_ts="2019-05-31 00:00:00"), root, "db", "query1")
    assert spark.read.json(f"{root}/db/query1").count() == 2


def test_long_readings_rerun_replaces(spark, sf0001, scratch):
    long = export.load_long_readings(spark, sf0001)
    path = f"{scratch}/long"
    export.write_long_readings(long, path)
    export.write_long_readings(long, path)
    back = spark.read.parquet(path)
    assert back.count() == long.count()
    assert {r["measure"] for r in back.select("measure").distinct().collect()} == {
        "temperature", "humidity", "pressure", "weather_description"}


def _read_wide(folder: str) -> list[str]:
    text = "".join(open(os.path.join(folder, p)).read() for p in sorted(os.listdir(folder))
                   if p.startswith("part-"))
    return text.splitlines()


def test_wide_files_round_trip(spark, scratch):
    cells = spark.createDataFrame(
        [("temperature", "2016-01-01 01:00:00", "B", "281"), ("temperature", "2016-01-01 00:00:00", "A", "280"),
         ("temperature", "2016-01-01 01:00:00", "A", ""), ("humidity", "2016-01-01 00:00:00", "A", "50")],
        "measure string, datetime string, city string, cell string")
    header = cells.groupBy("measure").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    path = f"{scratch}/wide"
    export.write_wide_files(cells, header, path, ["measure"])
    assert _read_wide(f"{path}/measure=temperature") == [
        "datetime,A,B", "2016-01-01 00:00:00,280,", "2016-01-01 01:00:00,,281"]
    assert _read_wide(f"{path}/measure=humidity") == ["datetime,A", "2016-01-01 00:00:00,50"]


def test_clean_files_keep_header_order(spark, scratch):
    lines = ["datetime,B,A", "2016-01-01 01:00:00,101300,",
             "2016-01-01 00:00:00,101300,7", "2016-01-01 02:00:00,900,",
             "datetime,B,A", "2016-01-01 01:00:00,1100,NaN"]
    folder = write_tables(spark, f"{scratch}/d", series=series_rows({"r/pressure.csv": lines}))
    cleaning.write_clean_files(spark, folder, f"{scratch}/clean")
    got = _read_wide(f"{scratch}/clean/region=r/file=pressure.csv")
    # The late re-send of 01:00 replaces the first line; A has one known value.
    assert got == ["datetime,B,A", "2016-01-01 00:00:00,101.3,7.0",
                   "2016-01-01 01:00:00,1100.0,7.0", "2016-01-01 02:00:00,900.0,7.0"]


def test_latest_reading_does_not_depend_on_row_order(spark):
    # One line that names its city twice gives two readings of the same landing and id.
    at, hour = dt.datetime(2016, 1, 2), dt.datetime(2016, 1, 1)
    rows = [("A", "temperature", hour, v, None, "file", at, 7) for v in (280.5, 281.5)]
    schema = "city string, measure string, ts timestamp_ntz, value double, label string, source string, landed_at timestamp, reading_id bigint"
    got = [export.latest_readings(spark.createDataFrame(r, schema).coalesce(1)).collect() for r in (rows, rows[::-1])]
    assert got[0] == got[1] and len(got[0]) == 1 and got[0][0]["source"] == "file"


def test_merge_is_idempotent(spark, sf0001, scratch):
    updates = export.latest_readings(export.reading_candidates(spark, sf0001))
    path = f"{scratch}/table"
    first = export.merge_latest_readings(spark, updates, path).collect()
    second = export.merge_latest_readings(spark, updates, path).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len(first) == export.upsert_latest_readings(spark, sf0001).count()
    # A later reading of one key replaces it and leaves other months untouched.
    one = updates.orderBy("city", "measure", "ts").limit(1).collect()[0]
    later = spark.createDataFrame(
        [(one["city"], one["measure"], one["ts"], 1.5, None, "feed", one["landed_at"] + dt.timedelta(days=1), 0)],
        updates.select(*export.READING_COLUMNS, "reading_id").schema)
    months_before = {p for p in os.listdir(f"{path}/measure={one['measure']}")}
    third = {(r["city"], r["measure"], r["ts"]): r["value"]
             for r in export.merge_latest_readings(spark, later, path).collect()}
    assert len(third) == len(first) and third[(one["city"], one["measure"], one["ts"])] == 1.5
    assert {p for p in os.listdir(f"{path}/measure={one['measure']}")} == months_before


def test_city_dimension_load_fails_on_conflict(spark, scratch):
    sites = [("A", 1.0, 2.0), ("A", 1.0, 2.0), ("B", 3.0, 4.0), ("B", 3.0, 4.5), ("C", 0.0, 0.0)]
    folder = write_tables(spark, f"{scratch}/d", sites=sites)
    report = f"{scratch}/report"
    with pytest.raises(ValueError, match="B"):
        geography.load_city_dimension(spark, folder, report)
    written = {r["city"]: (r["n_rows"], r["agree"]) for r in spark.read.parquet(report).collect()}
    assert written == {"A": (2, True), "B": (2, False)}
    ok = write_tables(spark, f"{scratch}/ok", sites=sites[:2] + sites[4:])
    dim = geography.load_city_dimension(spark, ok, f"{scratch}/report2")
    assert sorted(r["city"] for r in dim.collect()) == ["A", "C"]


def test_json_result_sorted_in_one_file(spark, sf0001, scratch):
    stats = country_stats.monthly_country_stats(spark, sf0001)
    target = f"{scratch}/sorted"
    write_json_result(stats, target, sort_by=country_stats.report_order(stats))
    part = [p for p in os.listdir(target) if p.startswith("part-")]
    rows = spark.read.schema(stats.schema).json(f"{target}/{part[0]}").collect()
    want = stats.orderBy(*country_stats.report_order(stats)).collect()
    assert len(part) == 1 and [tuple(r) for r in rows] == [tuple(r) for r in want]


def test_empty_descriptions_read_as_no_info(spark, scratch):
    from stratus.plans.readings import description_readings
    lines = ["datetime,A,B", "2016-01-01 00:00:00,sky is clear,", "2016-01-01 01:00:00,"]
    folder = write_tables(spark, f"{scratch}/d", series=series_rows({"r/weather_description.csv": lines}))
    got = sorted((r["line_no"], r["city"], r["weather"])
                 for r in description_readings(spark.read.parquet(f"{folder}/series_lines.parquet")).collect())
    assert got == [(2, "A", "sky is clear"), (2, "B", "no info"), (3, "A", "no info"), (3, "B", "no info")]


@pytest.mark.parametrize("name", ["export_result_document", "export_clear_sky_document", "export_gap_document"])
def test_export_documents_hold_the_whole_result_in_order(spark, sf001, name):
    from stratus.plans import clear_sky, seasonal_gap
    query, order = {
        "export_result_document": (country_stats.monthly_country_stats,
                                   [F.col("country").asc_nulls_first(), "year", "month", "measurementType"]),
        "export_clear_sky_document": (clear_sky.clear_sky_cities, ["year", "city"]),
        "export_gap_document": (seasonal_gap.seasonal_gap_ranking, ["year", "nation_city"]),
    }[name]
    doc = getattr(export, name)(spark, sf001, run_ts="2019-05-31 00:00:00").collect()
    assert len(doc) == 1 and doc[0]["query_timestamp"] == "2019-05-31 00:00:00"
    want = [tuple(r) for r in query(spark, sf001).orderBy(*order).collect()]
    assert [tuple(r) for r in doc[0]["result"]] == want


def test_exports_append_to_their_own_collection(spark, monkeypatch, tmp_path):
    rows = spark.createDataFrame([("2015", "Rome"), ("2014", "Turin")], "year string, city string")
    monkeypatch.setattr(export, "clear_sky_cities", lambda spark, data_dir: rows)
    for run_ts in ("2019-05-31 00:00:00", "2019-06-01 00:00:00"):
        doc = export.export_clear_sky_document(spark, "unused", run_ts=run_ts, root=str(tmp_path)).collect()
        assert [(d["query_timestamp"], [tuple(r) for r in d["result"]]) for d in doc] == [
            (run_ts, [("2014", "Turin"), ("2015", "Rome")])]
    stored = spark.read.json(str(tmp_path / "db" / "query1")).orderBy("query_timestamp").collect()
    assert [d["query_timestamp"] for d in stored] == ["2019-05-31 00:00:00", "2019-06-01 00:00:00"]


def test_stored_results_are_the_same_in_any_format(spark, scratch):
    # Made-up readings; the last line lands two days after the others.
    rows = series_rows({"r/temperature.csv": ["datetime,A", "2016-03-01 00:00:00,280.0", "2016-03-01 01:00:00,284.0",
                                              "2016-04-01 00:00:00,290.0"]})
    rows[2:] = [(*r[:5], r[5] + dt.timedelta(days=2)) for r in rows[2:]]
    folder = write_tables(spark, f"{scratch}/d", series=rows)
    for fmt in ("json", "parquet", "orc"):
        for _ in range(2):  # the second run finds the documents of the first
            got = export.compare_stored_results(spark, folder, root=f"{scratch}/store", db="weather", collection=fmt, fmt=fmt)
            assert sorted(tuple(r) for r in got.collect()) == [
                (None, "2016", "03", "Temperature", 280.0, 282.0, 0.0, 2.0),
                (None, "2016", "04", "Temperature", None, 290.0, None, 0.0)]
        assert spark.read.format(fmt).load(f"{scratch}/store/weather/{fmt}").count() == 4
