"""A folder holding the current result of a streaming aggregation.

A streaming aggregation in complete mode hands every micro-batch its whole current
result. ``SnapshotSink`` writes that result to ``<path>/batch=<id>/run=<id>``; the
newest completely written batch is the current answer, and ``read_latest`` returns it.
Results of such aggregations are small (one row per event type, date, category or
product), so rewriting them per batch is cheap, while the state that produces them
lives in the query's checkpoint and survives restarts.

Nothing is ever deleted. A batch replayed after a failure is written again under a
newer run id (run ids start with the time they were made), and only folders whose
write finished (Spark's ``_SUCCESS`` marker) are read, so a half-written attempt is
never taken for the answer.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SnapshotSink:
    """``foreachBatch`` target writing each batch's complete result under ``path``."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")
        self.run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch={batch_id:020d}/run={self.run}"
        batch.write.mode("errorifexists").parquet(target)


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose snapshot was written completely, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch=*/run=*/_SUCCESS"))
    folders = [m.getPath().getParent().toString() for m in (markers or [])]
    return sorted(folders, key=lambda f: f.rsplit("batch=", 1)[1])


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result written by ``SnapshotSink`` (empty before the first)."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1])
