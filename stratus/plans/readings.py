"""Typed readings shared by the query plans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.cells import (CLEAR_LABEL, MEASURE_LIMITS, NUMERIC_MEASURES,
                                     cell_number)
from stratus.operators.geo import city_countries, site_geography
from stratus.sources import tables
from stratus.sources.wide import description_cells, wide_cells

TEMPERATURE_MAX = MEASURE_LIMITS["temperature"]


def numeric_readings(lines: DataFrame, measures: Iterable[str] = NUMERIC_MEASURES,
                     temperature_max: float | None = TEMPERATURE_MAX) -> DataFrame:
    """Usable numeric cells: empty and 'NaN' dropped, hot temperatures dropped.

    Columns: file_name, line_id, line_no, landed_at, measure, ts, position,
    city, cell, value. Other measures are used unrepaired.
    """
    r = wide_cells(lines, measures).withColumn("value", cell_number("cell")) \
        .where(F.col("value").isNotNull())
    if temperature_max is not None:
        r = r.where((F.col("measure") != F.lit("temperature"))
                    | (F.col("value") <= F.lit(temperature_max)))
    return r


def temperature_readings(lines: DataFrame,
                         temperature_max: float | None = TEMPERATURE_MAX) -> DataFrame:
    return numeric_readings(lines, ["temperature"], temperature_max)


# Description given to an empty description cell.
NO_INFO = "no info"


def description_readings(lines: DataFrame, missing: str = NO_INFO) -> DataFrame:
    """file_name, line_no, ts, city and weather for every description cell.

    An empty (or absent trailing) cell is kept as the description ``missing``.
    """
    cells = description_cells(lines)
    return cells.select("file_name", "line_no", "ts", "city",
                        F.when(F.col("cell") == F.lit(""), F.lit(missing))
                        .otherwise(F.col("cell")).alias("weather"))


def clear_flags(lines: DataFrame, label: str = CLEAR_LABEL,
                first_hour: int = 7, last_hour: int = 20) -> DataFrame:
    """Description cells with ``clear``: 1 for the exact label in the daytime hours."""
    cells = description_cells(lines)
    clear = (F.col("cell") == F.lit(label)) & F.hour("ts").between(first_hour, last_hour)
    return cells.withColumn("clear", clear.cast("int"))


def load_geography(spark: SparkSession, data_dir: str, offset_at: str | None) -> tuple[DataFrame, DataFrame]:
    """(geography per city, raw sites) read from a data folder."""
    sites = tables.sites(spark, data_dir)
    return site_geography(sites, tables.boundaries(spark, data_dir), offset_at), sites


def load_countries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sites = tables.sites(spark, data_dir)
    return city_countries(sites, tables.boundaries(spark, data_dir)), sites


# Reference SQL (DuckDB) for the shared steps, used by tests to check the
# plans. The tables are registered as views under their own names.

# Wide files to long cells: header = first line, copies of it dropped,
# cells bound by position, missing trailing cells empty.
WIDE_CELLS_SQL = r"""
wide_hdr AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM series_lines GROUP BY file_name
),
wide_lines AS (
  SELECT l.file_name, l.line_id, l.line_no, l.landed_at,
         regexp_extract(l.file_name, '([^/]*)\.csv$', 1) AS measure,
         string_split(h.header, ',') AS names, string_split(l.line, ',') AS cells
  FROM series_lines l JOIN wide_hdr h USING (file_name)
  WHERE l.line <> h.header
),
wide_cells AS (
  SELECT file_name, line_id, line_no, landed_at, measure,
         CAST(strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
         pos AS position, names[pos + 1] AS city, coalesce(cells[pos + 1], '') AS cell
  FROM (SELECT *, unnest(range(1, len(names))) AS pos FROM wide_lines)
),
num_cells AS (
  SELECT *, CASE WHEN cell IN ('', 'NaN') THEN NULL ELSE TRY_CAST(cell AS DOUBLE) END AS value
  FROM wide_cells WHERE measure IN ('temperature', 'humidity', 'pressure')
),
readings AS (
  SELECT * FROM num_cells
  WHERE value IS NOT NULL AND (measure <> 'temperature' OR value <= 350)
)
"""

# Cities, their country (odd ray crossings, smallest name), their zone (from
# truncated coordinates) and the zone's offset at 2019-05-31 00:00:00 UTC.
SITE_GEOGRAPHY_SQL = r"""
site_dim AS (
  SELECT city, min(latitude) AS latitude, min(longitude) AS longitude FROM sites GROUP BY city
),
site_country AS (
  SELECT city, min(region) AS country FROM (
    SELECT d.city, b.region FROM site_dim d JOIN boundaries b
      ON b.kind = 'country' AND ((b.y1 > d.latitude) <> (b.y2 > d.latitude))
     AND d.longitude < b.x1 + (d.latitude - b.y1) * (b.x2 - b.x1) / (b.y2 - b.y1)
    GROUP BY d.city, b.region HAVING count(*) % 2 = 1)
  GROUP BY city
),
site_zone AS (
  SELECT city, min(region) AS tz FROM (
    SELECT d.city, b.region FROM site_dim d JOIN boundaries b
      ON b.kind = 'zone' AND ((b.y1 > trunc(d.latitude)) <> (b.y2 > trunc(d.latitude)))
     AND trunc(d.longitude) < b.x1 + (trunc(d.latitude) - b.y1) * (b.x2 - b.x1) / (b.y2 - b.y1)
    GROUP BY d.city, b.region HAVING count(*) % 2 = 1)
  GROUP BY city
),
zone_offset AS (
  SELECT tz, offset_min, CAST(trunc(offset_min / 60.0) AS INTEGER) AS offset_h FROM (
    SELECT tz, CAST(date_diff('minute', TIMESTAMP '2019-05-31 00:00:00',
              CAST(timezone(tz, TIMESTAMPTZ '2019-05-31 00:00:00+00') AS TIMESTAMP)) AS INTEGER) AS offset_min
    FROM (SELECT DISTINCT region AS tz FROM boundaries WHERE kind = 'zone'))
),
site_geo AS (
  SELECT d.city, d.latitude, d.longitude, c.country, z.tz, o.offset_h
  FROM site_dim d LEFT JOIN site_country c USING (city) LEFT JOIN site_zone z USING (city)
  LEFT JOIN zone_offset o ON o.tz = z.tz
)
"""


def with_ctes(*fragments: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",\n".join(f.strip() for f in fragments) + "\n"

# Feed messages: re-deliveries counted once (earliest landing kept), value
# split at its first comma.
FEED_SQL = r"""
feed_distinct AS (
  SELECT topic, msg_key, value, arg_min(msg_id, (landed_at, msg_id)) AS msg_id,
         min(landed_at) AS landed_at, count(*) AS deliveries
  FROM feed_messages GROUP BY topic, msg_key, value
),
feed_split AS (
  SELECT msg_id, topic, msg_key AS city, landed_at, deliveries,
         CASE WHEN topic = 'weatherforecast' THEN 'weather_description' ELSE topic END AS measure,
         CASE WHEN instr(value, ',') > 0 THEN substr(value, instr(value, ',') + 1) END AS cell,
         CAST(strptime(split_part(value, ',', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
  FROM feed_distinct
)
"""

# Latest line per file and datetime, repair and midpoint fill per file and city.
def clean_sql(recheck: bool = False) -> str:
    scaled = "value / pow(10, floor(log10(value)) + 1 - 3)"
    rescale = f"CASE WHEN {scaled} <= lim THEN {scaled} END" if recheck else scaled
    return f"""
latest_cells AS (
  SELECT * FROM num_cells QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, ts)
),
rep AS (
  SELECT file_name, measure, ts, city, value AS raw, lim,
         CASE WHEN value IS NULL THEN NULL WHEN value <= lim THEN value
              WHEN value >= 1000 THEN {rescale} END AS v
  FROM (SELECT *, CASE measure WHEN 'temperature' THEN 350 WHEN 'pressure' THEN 1200 ELSE 100 END AS lim
        FROM latest_cells)
),
nb AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY file_name, city ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    first_value(v IGNORE NULLS) OVER (PARTITION BY file_name, city ORDER BY ts
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
  FROM rep
),
cleaned AS (
  SELECT *, coalesce(v, (p + n) / 2, p, n) AS filled FROM nb
)
"""
