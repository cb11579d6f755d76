"""Streaming sources over landed tables and folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.session import local_path
from stratus.sources.tables import SCHEMAS, table_path


def folder_stream(spark: SparkSession, folder: str, schema: str, *, fmt: str = "parquet",
                  glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files arriving in ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table.

    A table stored as a folder of Parquet files is streamed as that folder;
    a table stored as a single file is streamed from its parent folder with
    a filter on its file name.
    """
    path = table_path(data_dir, name)
    is_local = "://" not in path or path.startswith("file:")
    if is_local and os.path.isfile(local_path(path)):
        return folder_stream(spark, data_dir, SCHEMAS[name], glob=f"{name}.parquet",
                             max_files_per_trigger=max_files_per_trigger)
    return folder_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
