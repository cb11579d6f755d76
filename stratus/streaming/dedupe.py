"""First deliveries of re-delivered messages, with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.sources.feed import MESSAGE_IDENTITY, distinct_messages
from stratus.streaming.keyed_table import KeyedTable

REDELIVERY_WINDOW_HOURS = 6

FIRST_DELIVERY_SCHEMA = ("msg_id bigint, topic string, msg_key string, value string, "
                         "landed_at timestamp, part string")


def add_first_deliveries(table: KeyedTable, batch: DataFrame, batch_id: int,
                         window_hours: int = REDELIVERY_WINDOW_HOURS) -> None:
    """Add the messages of a batch that are no re-deliveries to ``table``.

    Batches come in landing order. Of copies in one batch the earliest counts;
    copies of earlier messages are found in the table itself, in the days that
    the window before the batch reaches. So nothing is held in memory between
    batches, and a batch may be as large as the whole backlog.
    """
    rows = batch.persist()
    day = lambda at: F.date_format(at, "yyyyMMdd")
    since = rows.agg(day(F.min("landed_at") - F.make_dt_interval(F.lit(0), F.lit(window_hours)))).first()[0]
    first = distinct_messages(rows).drop("deliveries").withColumn("part", day("landed_at"))
    recent = table.read(table.parts(since) if since else [])
    fresh = first.join(recent.select(*MESSAGE_IDENTITY), list(MESSAGE_IDENTITY), "left_anti")
    table.append(fresh.select("msg_id", *MESSAGE_IDENTITY, "landed_at", "part"), batch_id)
    rows.unpersist()


def distinct_readings(messages: DataFrame, window_hours: int = REDELIVERY_WINDOW_HOURS) -> DataFrame:
    """Drop re-deliveries when any copy will do (aggregations), in the JVM with bounded state."""
    return messages.withWatermark("landed_at", f"{window_hours} hours") \
        .dropDuplicatesWithinWatermark(list(MESSAGE_IDENTITY))
