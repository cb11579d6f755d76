"""The live message feed: one reading per message.

A message's ``value`` is ``<datetime>,<cell>``; it is split at the first
comma. ``msg_key`` names the city and ``topic`` the measure, the
``weatherforecast`` topic carrying descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.cells import DESCRIPTION_MEASURE, DESCRIPTION_TOPIC
from stratus.functions.timefuncs import parse_ts

MESSAGE_IDENTITY = ("topic", "msg_key", "value")


def value_datetime(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.substring_index(v, ",", 1)


def value_cell(value: Column | str = "value") -> Column:
    """Text after the first comma; null when there is no comma."""
    v = F.col(value) if isinstance(value, str) else value
    pos = F.instr(v, ",")
    return F.when(pos > 0, v.substr(pos + F.lit(1), F.length(v)))


def topic_measure(topic: Column | str = "topic") -> Column:
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t == F.lit(DESCRIPTION_TOPIC), F.lit(DESCRIPTION_MEASURE)).otherwise(t)


def split_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Add dt_text, cell, ts (parsed), city and measure to feed messages."""
    ts = parse_ts(F.col("dt_text"))
    out = (messages
           .withColumn("dt_text", value_datetime())
           .withColumn("cell", value_cell())
           .withColumn("city", F.col("msg_key"))
           .withColumn("measure", topic_measure()))
    if strict:
        out = out.withColumn("ts", ts)
    return out


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity (topic, key, value text): its first delivery.

    Keeps the msg_id and landed_at of the earliest landing, smallest msg_id
    on ties. Computed with a partial aggregation, so a hot key does not land
    in one task.
    """
    first = F.min_by(F.struct("msg_id", "landed_at"), F.struct("landed_at", "msg_id"))
    n = F.count(F.lit(1))
    return (messages.groupBy(*MESSAGE_IDENTITY)
            .agg(first.alias("_f"), n.alias("deliveries"))
            .select(F.col("_f.msg_id").alias("msg_id"), *MESSAGE_IDENTITY,
                    F.col("_f.landed_at").alias("landed_at"), "deliveries"))
