"""Writing reports as comma-separated files and reading them back.

Reports are written without a header, NULL as an empty field, text exactly as stored
(Spark trims spaces on write unless told not to) and times as ``yyyy-MM-dd HH:mm:ss``, with
a fraction only where there is one.

A report can be made again, and any reader of its folder finds the newest complete run and
nothing else. Each run is first written to a hidden folder beside the report's, whose name
begins with ``_``, and takes the report's name once it is complete; the run before it goes back
to a hidden name. So nothing is deleted, and no reader ever meets half a report.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by writer and reader so that a report reads back exactly.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _hidden(path: str) -> str:
    """A new hidden name beside ``path``; names made later sort later."""
    folder, name = path.rsplit("/", 1)
    return f"{folder}/_{name}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, run: str, path: str) -> None:
    """Give the complete ``run`` the name ``path``, and the report that has it a hidden one."""
    fs, make = _file_system(spark, run)
    if fs.exists(make(path)):
        found = [(status.isFile(), status.getPath().getName()) for status in fs.listStatus(make(path))]
        if not all(is_file and name.startswith(("part-", "_", ".")) for is_file, name in found):
            raise ValueError(f"{path} holds more than a report")
        if not fs.rename(make(path), make(_hidden(path))):
            raise OSError(f"the report before could not be set aside: {path}")
    if not fs.rename(make(run), make(path)):
        raise OSError(f"the report is complete but could not be named {path}: {run}")


def write_report(
    df: DataFrame,
    path: str,
    single_file: bool = True,
    order_by: Sequence[Column | str] | None = None,
) -> str:
    """Write ``df`` as headerless CSV and make it the report at ``path``; return that folder.

    With ``single_file`` the rows go through one task into one file, sorted by
    ``order_by``; use it only for small, aggregated reports. Otherwise every partition
    writes its own file in parallel.
    """
    out, path = df, path.rstrip("/")
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    times = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    run = _hidden(path)
    out.withColumns(times).write.mode("errorifexists").options(**CSV_OPTIONS).csv(run)
    _publish(df.sparkSession, run, path)
    return path


# Stands in for a quoted empty field while reading, so that an empty text reads back
# as "" and only an unquoted empty field as NULL.
_EMPTY_TEXT = "\u0000"


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report`` with its original schema.

    A text may hold line breaks, so each file is read by one task.
    """
    written = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType) for f in schema.fields]
    )
    options = {"mode": "FAILFAST", "emptyValue": _EMPTY_TEXT, "multiLine": "true", **CSV_OPTIONS}
    raw = spark.read.schema(written).options(**options).csv(path)
    columns = [
        F.when(F.col(f.name) == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*columns)
