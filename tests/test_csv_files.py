"""Wide CSV files and the city file read into the landed tables. All names and readings are made up."""

import os
from stratus.sources import csv_files, tables


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_lines_are_numbered_across_splits(spark, scratch):
    lines = ["datetime,A,B"] + [f"2016-01-{1 + h // 24:02d} {h % 24:02d}:00:00,{280 + h % 7},{290 - h % 5}"
                                for h in range(24 * 20)]
    _write(f"{scratch}/in/r1/temperature.csv", lines)
    _write(f"{scratch}/in/r2/temperature.csv", lines[:50])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = csv_files.read_wide_csv(spark, f"{scratch}/in/*/temperature.csv")
        got = {}
        for r in df.collect():
            got.setdefault(r["file_name"].rsplit("/", 2)[-2], []).append((r["line_no"], r["line"]))
        parts = df.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts > 2
    assert sorted(got["r1"]) == list(enumerate(lines, start=1))
    assert sorted(got["r2"]) == list(enumerate(lines[:50], start=1))
    assert {r["topic"] for r in df.select("topic").distinct().collect()} == {"temperature"}
    assert df.select("line_id").distinct().count() == len(lines) + 50
