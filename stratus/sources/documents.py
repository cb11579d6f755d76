"""Result documents: a whole (aggregated) result nested in one timestamped row."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DOC_TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def run_timestamp(run_ts: str | _dt.datetime | None = None) -> str:
    """The run time as 'yyyy-MM-dd HH:mm:ss' (UTC now when not given)."""
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(run_ts, _dt.datetime):
        return run_ts.strftime(DOC_TS_FORMAT)
    return str(run_ts)


def result_document(result: DataFrame, sort_by: Sequence[Column | str] | None = None,
                    run_ts: str | _dt.datetime | None = None) -> DataFrame:
    """One row: query_timestamp and ``result``, every result row as a struct, sorted.

    ``sort_by`` lists the sort keys (nulls first, ascending); by default the
    result's own columns in order. An empty result gives an empty array.
    The whole result becomes one row, so this is meant for aggregated
    results only.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in (sort_by or result.columns)]
    row = F.struct(*[F.col(c) for c in result.columns])
    entry = F.struct(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).alias("k"),
                     row.alias("r"))
    doc = result.agg(F.sort_array(F.collect_list(entry)).alias("_items"))
    return doc.select(F.lit(run_timestamp(run_ts)).alias("query_timestamp"),
                      F.transform("_items", lambda x: x["r"]).alias("result"))


def append_document(doc: DataFrame, root: str, db: str, collection: str, fmt: str = "json") -> str:
    """Append documents to a collection of a database; returns its folder.

    Any data source of Spark can be the format. File formats write under
    ``<root>/<db>/<collection>``; a document store's connector finds the names in
    the options ``database`` and ``collection``.
    """
    path = f"{root.rstrip('/')}/{db}/{collection}"
    doc.coalesce(1).write.format(fmt).mode("append").options(
        database=db, collection=collection, ignoreNullFields="false").save(path)
    return path


def read_documents(spark: SparkSession, root: str, db: str, collection: str, schema: StructType | str,
                   fmt: str = "json") -> DataFrame:
    """The documents of a collection, with the schema that they were written with."""
    return spark.read.format(fmt).schema(schema).options(database=db, collection=collection) \
        .load(f"{root.rstrip('/')}/{db}/{collection}")
