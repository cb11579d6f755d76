"""Zone-less time helpers.

Readings carry zone-less timestamps (``timestamp_ntz``) that are treated as
UTC. The helpers here never go through the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The instant at which zone offsets are read unless a caller passes another
# one: a northern summer instant, so zones with daylight saving report their
# summer offset. Passing ``offset_at=None`` uses the current time instead.
DEFAULT_OFFSET_AT = "2019-05-31 00:00:00"


def parse_ts(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; malformed text fails."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp_ntz(c, F.lit(TS_FORMAT))


TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def try_parse_ts(text: Column | str) -> Column:
    """As parse_ts, but malformed text or an impossible date gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86400)
            + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c))


def offset_instant(offset_at: str | None) -> Column:
    """The zone-less UTC instant at which offsets are read."""
    if offset_at is None:
        offset_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(offset_at), F.lit(TS_FORMAT))


def utc_offset_minutes(tz: Column | str, offset_at: str | None = DEFAULT_OFFSET_AT) -> Column:
    """UTC offset of zone ``tz`` at ``offset_at`` in minutes, daylight saving included."""
    zone = F.col(tz) if isinstance(tz, str) else tz
    at = offset_instant(offset_at)
    local = F.convert_timezone(F.lit("UTC"), zone, at)
    return ((epoch_seconds(local) - epoch_seconds(at)) / F.lit(60)).cast("int")


def whole_hours(minutes: Column) -> Column:
    """Minutes to whole hours, truncated toward zero."""
    return (F.signum(minutes) * F.floor(F.abs(minutes) / F.lit(60))).cast("int")


def shift_hours(ts: Column | str, hours: Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(0), hours.cast("int"))


def to_local_historical(ts: Column | str, tz: Column | str) -> Column:
    """The UTC wall clock ``ts`` seen in zone ``tz`` under its rules at that instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    zone = F.col(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), zone, c)


def two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")
