"""Wide hourly files landed line by line, turned into long cells.

A wide file is the set of ``series_lines`` rows sharing a ``file_name``. Its
line with the smallest ``line_no`` is the header ``datetime,<city>,...``;
every later line whose text equals the header is a repeated header and is
dropped. Each remaining data line holds ``yyyy-MM-dd HH:mm:ss`` and one cell
per header city, bound by position; trailing cells that are missing count as
empty.

The header of a file is found with a partial aggregation and joined back on
``file_name``. The join is a plain equi-join: adaptive execution turns it
into a broadcast join when the header table is small and otherwise keeps a
shuffle join, splitting an oversized file if one holds most of the lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.cells import DESCRIPTION_MEASURE
from stratus.functions.timefuncs import parse_ts
from stratus.operators.joins import computed_broadcast


def file_measure(file_name: Column | str = "file_name") -> Column:
    """The file's base name without '.csv': the measure it holds."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)\.csv$", 1)


def file_region(file_name: Column | str = "file_name") -> Column:
    """The folder part of the file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def file_base_name(file_name: Column | str = "file_name") -> Column:
    """The last part of the file name, such as 'temperature.csv'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)$", 1)


def measure_files(lines: DataFrame, measures: Iterable[str] | None) -> DataFrame:
    """Keep the lines of files holding the given measures (all when None)."""
    if measures is None:
        return lines
    names = list(measures)
    cond = None
    for m in names:
        c = F.col("file_name").endswith(f"{m}.csv") & (file_measure() == F.lit(m))
        cond = c if cond is None else (cond | c)
    return lines.where(cond)


def file_headers(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per file: the text and line_no of its header (smallest line_no).

    The smallest line_no per file is a hash aggregation over two small
    columns, combined map-side; only the lines at those numbers are then
    fetched, so the lines are never sorted. Of several copies of a file's
    first line, the smallest text counts. ``keep`` names columns of the header
    line to return as well.
    """
    keep = list(keep)
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    header = F.min(F.struct(F.col("line").alias("header"), *keep)).alias("_first")
    return (lines.select("file_name", "line_no", "line", *keep).join(first, ["file_name", "line_no"])
            .groupBy("file_name", F.col("line_no").alias("header_line_no")).agg(header)
            .select("file_name", "header_line_no", "_first.*"))


def header_cities(header: Column | str = "header") -> Column:
    """The header's city names, in position order."""
    h = F.col(header) if isinstance(header, str) else header
    names = F.split(h, ",", -1)
    return F.slice(names, 2, F.size(names) - 1)


def attach_per_file(lines: DataFrame, per_file: DataFrame) -> DataFrame:
    """Join a one-row-per-file table to the lines on ``file_name``.

    A left join: only the per-file side can then be broadcast, so the lines
    always stay on the streaming side, spread over their own tasks, even
    when both sides are small enough to broadcast. Callers filter with
    null-safe comparisons so the optimizer keeps the join an outer one.
    """
    return lines.join(per_file, "file_name", "left")


def data_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines that are not the header nor a copy of it, with the header attached."""
    if headers is None:
        headers = file_headers(lines)
    return (attach_per_file(lines, headers.select("file_name", "header"))
            .where(~F.col("line").eqNullSafe(F.col("header"))))


def explode_cells(data: DataFrame, keep: Iterable[str] = (), own_header: str = "header") -> DataFrame:
    """One row per data line and header city.

    Output: the ``keep`` columns, ``ts`` (parsed), ``position`` (1 for the
    first city), ``city`` and ``cell`` (text, '' when the line is short).
    The line is split and its datetime parsed once, before the line is cut
    into cells. ``header`` names the cells; ``own_header`` is the header of the
    line's own file, where that is another.
    """
    keep = list(keep)
    lined = data.select(
        *keep,
        F.split(F.col("line"), ",", -1).alias("_cells"),
        line_ts(F.substring_index(F.col("line"), ",", 1), F.col(own_header)).alias("ts"),
        header_cities().alias("_cities"))
    # The outer form infers no not-null filter on the header, so the join
    # that attached the header stays an outer join (see attach_per_file);
    # the null row it yields for a header without cities is dropped.
    exploded = lined.select(*keep, "_cells", "ts",
                            F.posexplode_outer("_cities").alias("_pos", "city")) \
        .where(F.col("city").isNotNull())
    return exploded.select(
        *keep,
        "ts",
        (F.col("_pos") + 1).alias("position"),
        "city",
        F.coalesce(F.get(F.col("_cells"), F.col("_pos") + 1), F.lit("")).alias("cell"))


def line_ts(first_field: Column, own_header: Column) -> Column:
    """The datetime of a data line; malformed text fails the job.

    Filters on the datetime may run before header lines are dropped, so a
    line that equals its file's header gives null instead of failing.
    """
    return F.when(F.col("line").eqNullSafe(own_header), F.lit(None).cast("timestamp_ntz")) \
        .otherwise(parse_ts(first_field))


WIDE_KEEP = ("file_name", "line_id", "line_no", "landed_at", "measure")


def wide_cells(lines: DataFrame, measures: Iterable[str] | None = None,
               latest_only: bool = False) -> DataFrame:
    """Long cells of every wide file holding one of ``measures``.

    Columns: file_name, line_id, line_no, landed_at, measure, ts, position,
    city, cell. Repeated lines and late re-sends are all kept, unless
    ``latest_only``: then per file and datetime only the line with the
    largest line_no survives (a late re-send replaces the earlier line).
    The choice is made on whole lines, before they are cut into cells.
    """
    picked = measure_files(lines, measures).select(
        "file_name", "line_id", "line_no", "landed_at", "line")
    data = data_lines(picked).withColumn("measure", file_measure())
    if latest_only:
        data = latest_per_datetime(data, picked)
    return explode_cells(data, WIDE_KEEP)


def datetime_text() -> Column:
    """The first field of a line."""
    return F.substring_index(F.col("line"), ",", 1)


def repeated_datetimes(lines: DataFrame) -> DataFrame:
    """Datetime texts (``_dt``) that several lines of a file carry, with the largest line_no.

    Only the datetimes are aggregated, combined map-side; the few that repeat
    can then be sent to the lines, which need no shuffle.
    """
    found = lines.groupBy("file_name", datetime_text().alias("_dt")).agg(
        F.max("line_no").alias("_last"), F.count(F.lit(1)).alias("_n"))
    return computed_broadcast(found.where(F.col("_n") > 1).drop("_n"))


def latest_per_datetime(data: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Keep, per file and datetime text, the data line with the largest line_no.

    Repeated datetimes may be looked up in the raw ``lines`` the data lines
    come from: header lines carry the datetime text 'datetime', which no data
    line has, so the result is the same without a second header lookup. Lines
    without text or number are dropped.
    """
    repeated = repeated_datetimes(data if lines is None else lines)
    known = data.where(F.col("line").isNotNull() & F.col("line_no").isNotNull()).withColumn("_dt", datetime_text())
    return (known.join(repeated, ["file_name", "_dt"], "left")
            .where(F.coalesce(F.col("_last"), F.col("line_no")) == F.col("line_no")).drop("_dt", "_last"))


def description_cells(lines: DataFrame) -> DataFrame:
    return wide_cells(lines, [DESCRIPTION_MEASURE])
