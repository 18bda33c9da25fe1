"""Continuous loading of delivered event lines into the typed event table.

New line files are picked up as they land, parsed with the strict rule of
``shoplens.sources.lines`` and appended to a Parquet table. The file sink records each
committed micro-batch in the table's ``_spark_metadata`` log and the query records its
progress in the checkpoint, so after any stop (or a lost executor) the job resumes at
the first uncommitted batch: no line is lost and none is loaded twice. Readers that
open the table with ``spark.read.parquet`` see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.lines import parse_event_lines
from shoplens.sources.tables import EVENT_LINES_SCHEMA
from shoplens.streaming.sources import read_line_stream


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading line files from ``source`` into the Parquet table at ``table``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default the query loads
    what has arrived and stops.
    """
    lines = read_line_stream(spark, source, max_files_per_trigger)
    events = parse_event_lines(lines, mode="strict")
    writer = (
        events.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_ingest(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load everything that has arrived at ``source`` and return the table so far.

    ``state_dir`` holds ``table/`` and ``checkpoint/``; reuse it to resume.
    """
    table = f"{state_dir}/table"
    start_ingest(spark, source, table, f"{state_dir}/checkpoint", max_files_per_trigger=max_files_per_trigger).awaitTermination()
    schema = parse_event_lines(spark.createDataFrame([], EVENT_LINES_SCHEMA)).schema
    return spark.read.schema(schema).parquet(table)
