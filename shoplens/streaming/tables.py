"""Tables that a stream adds rows to, each row once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_appending(spark: SparkSession, rows: DataFrame, state_dir: str) -> DataFrame:
    """Bring a stream up to date and return all rows it has ever written.

    The table's log names complete micro-batches only, and the stream's state lies in a
    checkpoint beside it: a stopped job goes on where it was, and no row is lost or written twice.
    """
    table = f"{state_dir}/output"
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", table)
    writer.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(rows.schema).parquet(table)
