"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import write_and_reread


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach.

    ``links`` has the columns ``a`` and ``b``; nodes without links are absent.
    Every round maps each node to its smallest neighbour and contracts the
    graph, so the links shrink fast and only a count reaches the driver.
    """
    both = lambda df: df.select("a", "b").unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = write_and_reread(both(links).where("a <> b").distinct(), "links")
    found = None
    while True:
        nearest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        nearest = write_and_reread(nearest, "nearest")
        step = nearest.select(F.col("a").alias("component"), "to")
        if found is None:
            found = nearest.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            found = found.join(step, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        found = write_and_reread(found, "components")
        at = lambda c: nearest.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to"))
        links = write_and_reread(
            links.join(at("a"), "a").join(at("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .where("a <> b").distinct(), "links")
        if links.isEmpty():
            return found
