"""Loading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schema import EVENT_SCHEMA

EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

CATEGORY_TREE_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
    ]
)


# Parquet options for event tables this library writes: bloom filters on the session
# and user ids let a lookup of one session or user (a path or journey report) skip the
# row groups that cannot hold it, which min/max statistics cannot do for random ids.
EVENT_TABLE_OPTIONS = {
    "parquet.bloom.filter.enabled#user_session": "true",
    "parquet.bloom.filter.enabled#user_id": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types (a no-op when they match)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log ``shop_events``."""
    return conform(spark.read.parquet(table_path(data_dir, "shop_events")), EVENT_SCHEMA)


def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered event files, ``event_lines``."""
    return conform(spark.read.parquet(table_path(data_dir, "event_lines")), EVENT_LINES_SCHEMA)


def load_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category lookup ``category_tree``."""
    return conform(spark.read.parquet(table_path(data_dir, "category_tree")), CATEGORY_TREE_SCHEMA)


def append_events(events: DataFrame, table: str) -> str:
    """Append typed events to the Parquet event table at ``table`` (made on first use).

    Appending adds files and never touches existing ones; the table gets bloom filters
    on session and user ids for later lookups.
    """
    events.write.mode("append").options(**EVENT_TABLE_OPTIONS).parquet(table)
    return table


def write_by_date(events: DataFrame, table: str) -> str:
    """Write events as a new Parquet table with a folder for each ``event_date``.

    Rebalancing by date first gives every date a few files of a good size, and splits busy
    dates over several tasks, instead of a small file from every task for every date.
    """
    by_date = events.hint("rebalance", "event_date")
    by_date.write.mode("errorifexists").options(**EVENT_TABLE_OPTIONS).partitionBy("event_date").parquet(table)
    return table


def quarantine_lines(rejected: DataFrame, table: str) -> str:
    """Append rejected delivered lines (with their source position) to ``table``."""
    rejected.write.mode("append").parquet(table)
    return table
