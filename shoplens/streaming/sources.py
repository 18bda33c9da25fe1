"""Reading tables as streams of arriving files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.tables import EVENT_LINES_SCHEMA


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or for a single file.

    A landing folder is watched as it is. A path ending in ``.parquet`` that names one
    file becomes a one-name glob (``dir/{name}``), because the stream source treats a
    plain path as the base folder of its files.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        folder, name = posixpath.split(path.rstrip("/"))
        return f"{folder}/{{{name}}}"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest first, in micro-batches."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed events arriving as Parquet files."""
    return read_stream(spark, path, EVENT_SCHEMA, max_files_per_trigger)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered event lines (file_name, line_no, line) arriving as Parquet files."""
    return read_stream(spark, path, EVENT_LINES_SCHEMA, max_files_per_trigger)
