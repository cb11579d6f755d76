"""The nearest points on the globe, found through a grid instead of all pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.session import checkpoint_root

_AXES = ("x", "y", "z")


def on_sphere(places: DataFrame, key: str, latitude: str, longitude: str) -> DataFrame:
    """``key`` and the place as a point on the unit sphere, where neither the date
    line nor the poles are special."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return places.select(key, (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def nearest_places(queries: DataFrame, others: DataFrame, k: int, key: str = "city") -> DataFrame:
    """Each ``key`` of ``queries`` with the ``k`` nearest of ``others`` as ``neighbour``.

    Both hold points from ``on_sphere``, one row a key. A key is not its own
    neighbour; of equally near ones the smaller key counts. Space is cut into
    cubes, and a point meets those in its own and the touching cubes. All that
    lie within one edge length are there, so points with ``k`` neighbours that
    near are done; the others look again in cubes twice as wide.
    """
    checkpoint_root(queries.sparkSession)
    # Of many places at one point, only the first names can be among anyone's nearest.
    first = Window.partitionBy(*_AXES).orderBy(key)
    others = others.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).drop("_n").checkpoint()
    edge = min(2.0, math.sqrt(4 * math.pi * k / max(others.count(), 1)))
    found = None
    while True:
        at = [F.floor(F.col(c) / edge).cast("long") for c in _AXES]
        around = [F.explode(F.sequence(a - 1, a + 1)).alias(f"c{c}") for a, c in zip(at, _AXES)]
        near = queries
        for one in around:
            near = near.select("*", one)
        cubes = others.select(F.col(key).alias("neighbour"), *(F.col(c).alias(f"o{c}") for c in _AXES),
                              *(a.alias(f"c{c}") for a, c in zip(at, _AXES)))
        distance = sum((F.pow(F.col(c) - F.col(f"o{c}"), 2) for c in _AXES), F.lit(0.0))
        met = near.join(cubes, [f"c{c}" for c in _AXES]).where(F.col(key) != F.col("neighbour")).withColumn("d", distance)
        rank = F.row_number().over(Window.partitionBy(key).orderBy("d", "neighbour"))
        best = met.select(key, "neighbour", "d", rank.alias("rank")).where(F.col("rank") <= k).checkpoint()
        # The farthest points of the sphere are two apart.
        done = best if edge >= 2 else best.join(
            best.where((F.col("rank") == k) & (F.col("d") <= edge * edge)).select(key), key, "left_semi")
        done = done.select(key, "neighbour", "rank")
        found = done if found is None else found.unionByName(done)
        if edge >= 2:
            return found
        queries = queries.join(done.select(key), key, "left_anti").checkpoint()
        if queries.isEmpty():
            return found
        edge = min(2.0, 2 * edge)
