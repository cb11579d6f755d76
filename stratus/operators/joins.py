"""Joins against small dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import checkpoint_root

# Largest dimension, in rows, that is shipped to every task instead of
# being joined through a shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, bound: DataFrame | None = None,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when its size is proven to be bounded.

    ``bound`` is a cheap input whose row count is an upper bound of
    ``small``'s (for example the raw dimension table a derived dimension
    comes from); it defaults to ``small`` itself. Above ``max_rows`` the
    frame is returned unmarked and the join stays a shuffle join, which
    adaptive execution may still convert at run time.
    """
    rows = (bound if bound is not None else small).count()
    return F.broadcast(small) if rows <= max_rows else small


def computed_broadcast(few: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Compute ``few`` at once and mark it for broadcast if it has turned out small.

    For exceptions found among many rows, such as repeated keys: their number
    has no bound known beforehand, and Spark would plan the join as if they
    were as many as the rows they were found in, shuffling all of these.
    """
    checkpoint_root(few.sparkSession)
    return bounded_broadcast(few.checkpoint(), max_rows=max_rows)
