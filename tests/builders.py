"""Small landed tables built by the tests. All names and readings are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from stratus.sources.tables import SCHEMAS

BASE_LANDED = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def square(region: str, kind: str, x0: float, y0: float, x1: float, y1: float) -> list[tuple]:
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    return ring(region, kind, pts)


def ring(region: str, kind: str, pts: list[tuple[float, float]]) -> list[tuple]:
    edges = []
    for i, (a, b) in enumerate(zip(pts, pts[1:] + pts[:1]), start=1):
        edges.append((region, kind, i, float(a[0]), float(a[1]), float(b[0]), float(b[1])))
    return edges


def series_rows(files: dict[str, list[str]], topics: dict[str, str] | None = None) -> list[tuple]:
    """series_lines rows from {file_name: [header, line, ...]}; landing follows line order."""
    rows = []
    line_id = 1
    for file_name, lines in files.items():
        measure = file_name.rsplit("/", 1)[-1].removesuffix(".csv")
        topic = (topics or {}).get(file_name) or ("weatherforecast" if measure == "weather_description"
                                                  else measure)
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, file_name, topic, no, text,
                         BASE_LANDED + dt.timedelta(minutes=line_id)))
            line_id += 1
    return rows


def feed_rows(messages: list[tuple]) -> list[tuple]:
    """feed_messages rows from (topic, key, value[, landed_at]) tuples; ids follow list order."""
    rows = []
    for i, m in enumerate(messages, start=1):
        landed = m[3] if len(m) > 3 else BASE_LANDED + dt.timedelta(minutes=i)
        rows.append((i, m[0], m[1], m[2], landed))
    return rows


def write_tables(spark: SparkSession, folder: str, *, sites=None, boundaries=None,
                 series=None, feed=None) -> str:
    """Write the given rows as the four landed tables under ``folder``."""
    data = {"sites": sites or [], "boundaries": boundaries or [],
            "series_lines": series or [], "feed_messages": feed or []}
    os.makedirs(folder, exist_ok=True)
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def hours(day: dt.date, first: int = 0, last: int = 23) -> list[dt.datetime]:
    return [dt.datetime(day.year, day.month, day.day, h) for h in range(first, last + 1)]


def fmt(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")
