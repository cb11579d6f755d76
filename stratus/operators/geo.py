"""Countries and time zones of cities from boundary polygons.

Boundaries are lists of straight edges per region (``kind`` is 'country' or
'zone'). A point lies in a region when an eastward ray from it crosses an
odd number of the region's edges; an edge counts when exactly one end lies
above the point's latitude and it meets that latitude east of the point.
Where several regions contain a point the smallest name wins; where none
does the region is null.

The point-in-polygon test is an equi-join on whole-degree latitude bands:
each edge is listed once per band it spans, and a point only meets the
edges of its own band, so the join never pairs every point with every edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.timefuncs import DEFAULT_OFFSET_AT, utc_offset_minutes, whole_hours
from stratus.operators.joins import bounded_broadcast


def region_edges(boundaries: DataFrame, kind: str | None = None) -> DataFrame:
    """Non-horizontal edges (of one kind, or all), one row per latitude band spanned."""
    b = boundaries if kind is None else boundaries.where(F.col("kind") == F.lit(kind))
    e = (b.select("region", "kind", "edge_no", "x1", "y1", "x2", "y2")
         .dropDuplicates(["kind", "region", "edge_no"])
         .where(F.col("y1") != F.col("y2")))
    lo = F.floor(F.least("y1", "y2")).cast("int")
    hi = F.floor(F.greatest("y1", "y2")).cast("int")
    return e.withColumn("band", F.explode(F.sequence(lo, hi)))


def crosses(x: Column, y: Column) -> Column:
    """True when the edge (x1, y1)-(x2, y2) is crossed by the eastward ray from (x, y)."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > y) != (y2 > y)
    meet_x = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return straddles & (x < meet_x)


def containing_region(points: DataFrame, edges: DataFrame, key: str | list[str] = "city",
                      x: str = "x", y: str = "y", out: str = "region") -> DataFrame:
    """For each distinct ``key`` of ``points`` the smallest containing region (or null).

    When ``key`` includes ``kind``, points are only tested against the
    edges of their own kind, so several lookups share one join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    on = ["band", "kind"] if "kind" in keys else ["band"]
    p = points.select(*keys, x, y).withColumn("band", F.floor(F.col(y)).cast("int"))
    e = bounded_broadcast(edges.select(*on, "region", "x1", "y1", "x2", "y2"))
    hits = (p.join(e, on)
            .where(crosses(F.col(x), F.col(y)))
            .groupBy(*keys, "region").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") % 2 == 1)
            .groupBy(*keys).agg(F.min("region").alias(out)))
    return p.select(*keys).distinct().join(hits, keys, "left")


def site_dimension(sites: DataFrame, fail_on_conflict: bool = True) -> DataFrame:
    """One row per city: repeated identical rows count once.

    A city listed with two different coordinate pairs fails the job when
    the result is evaluated.
    """
    g = sites.groupBy("city").agg(
        F.min("latitude").alias("latitude"), F.max("latitude").alias("_lat_hi"),
        F.min("longitude").alias("longitude"), F.max("longitude").alias("_lon_hi"))
    if fail_on_conflict:
        conflict = ((F.col("latitude") != F.col("_lat_hi"))
                    | (F.col("longitude") != F.col("_lon_hi")))
        g = g.where(F.when(conflict, F.raise_error(
            F.concat(F.lit("city listed with conflicting coordinates: "), F.col("city"))))
            .otherwise(F.lit(True)))
    return g.select("city", "latitude", "longitude")


def site_geography(sites: DataFrame, boundaries: DataFrame,
                   offset_at: str | None = DEFAULT_OFFSET_AT) -> DataFrame:
    """city, latitude, longitude, country, tz and offset_h for every distinct city.

    country contains the coordinates; tz contains the coordinates truncated
    toward zero to whole degrees; offset_h is tz's UTC offset at
    ``offset_at`` in whole hours, truncated toward zero. Both lookups run
    in one join against the edges of both kinds.
    """
    dim = site_dimension(sites)
    exact = dim.select("city", F.lit("country").alias("kind"),
                       F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    truncated = dim.select(
        "city", F.lit("zone").alias("kind"),
        F.col("longitude").cast("long").cast("double").alias("x"),
        F.col("latitude").cast("long").cast("double").alias("y"))
    found = containing_region(exact.unionByName(truncated), region_edges(boundaries),
                              key=["city", "kind"])
    regions = found.groupBy("city").agg(
        F.max(F.when(F.col("kind") == "country", F.col("region"))).alias("country"),
        F.max(F.when(F.col("kind") == "zone", F.col("region"))).alias("tz"))
    geo = dim.join(regions, "city", "left")
    offset = whole_hours(utc_offset_minutes("tz", offset_at))
    return geo.select("city", "latitude", "longitude", "country", "tz",
                      F.when(F.col("tz").isNotNull(), offset).cast("int").alias("offset_h"))


def city_countries(sites: DataFrame, boundaries: DataFrame) -> DataFrame:
    """city and country only: no zone lookup."""
    dim = site_dimension(sites)
    exact = dim.select("city", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    return containing_region(exact, region_edges(boundaries, "country"), out="country")


def zone_offsets(boundaries: DataFrame, offset_at: str | None = DEFAULT_OFFSET_AT) -> DataFrame:
    """tz, offset_min and offset_h for every zone region of the boundaries."""
    zones = boundaries.where(F.col("kind") == F.lit("zone")).select(F.col("region").alias("tz")).distinct()
    minutes = utc_offset_minutes("tz", offset_at)
    return zones.select("tz", minutes.alias("offset_min"),
                        whole_hours(minutes).alias("offset_h"))


def attach_geography(facts: DataFrame, geo: DataFrame, sites: DataFrame,
                     how: str = "left") -> DataFrame:
    """Join a per-city dimension to readings, broadcasting it when the sites table is small."""
    return facts.join(bounded_broadcast(geo, bound=sites), "city", how)
