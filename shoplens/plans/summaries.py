"""Small daily summaries that answer later questions without reading events again.

Users are kept as one sketch a day (theta sketches from Apache DataSketches), which can be
united and intersected; sales are kept as one row for each delivered file and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import event_date
from shoplens.operators.filters import of_type
from shoplens.schema import PURCHASE

# log2 of the user ids that a sketch keeps: exact up to about 16,000 users, then within about 1%.
SKETCH_LG_K = 14


def daily_user_sketches(ev: DataFrame) -> DataFrame:
    """One row per UTC date with known users: ``event_date`` and the sketch ``users`` (at most 128 KB)."""
    known = ev.where(F.col("user_id").isNotNull()).select(event_date("event_time").alias("event_date"), "user_id")
    return known.groupBy("event_date").agg(F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("users"))


def rolling_active_users(sketches: DataFrame, days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Active and returning users of the periods that end on each stored date.

    ``users`` were active in the last so many days, ``returning_users`` also in the equally long
    period right before. Both are estimates from ``daily_user_sketches`` alone.
    """
    length = F.explode(F.array(*map(F.lit, days))).alias("days")
    offsets = F.explode(F.sequence(F.lit(0), F.lit(2) * F.col("days") - F.lit(1))).alias("offset")
    counted = sketches.select("event_date", "users", length).select("*", offsets)
    ends = sketches.select("event_date")
    current = F.col("offset") < F.col("days")
    periods = counted.select(
        F.date_add("event_date", F.col("offset")).alias("event_date"),
        "days",
        F.when(current, F.col("users")).alias("now"),
        F.when(~current, F.col("users")).alias("before"),
    )
    united = periods.join(ends, "event_date", "left_semi").groupBy("event_date", "days").agg(
        F.theta_union_agg("now", SKETCH_LG_K).alias("now"), F.theta_union_agg("before", SKETCH_LG_K).alias("before")
    )
    return united.select(
        "event_date",
        "days",
        F.theta_sketch_estimate("now").alias("users"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("returning_users"),
    )


DAILY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def add_daily_sales(spark: SparkSession, events: DataFrame, table: str, first: bool = False) -> None:
    """Append the daily sales of newly delivered files to the Parquet table at ``table``.

    ``events`` have the ``file_name`` they came in. Files that the table already holds are left
    out, so a delivery can be repeated after a failure. ``first`` makes the table.
    """
    sales = of_type(events, PURCHASE).where(F.col("event_time").isNotNull())
    if not first:
        stored = spark.read.schema(DAILY_SALES_SCHEMA).parquet(table).select("file_name").distinct()
        sales = sales.join(stored, "file_name", "left_anti")
    totals = sales.groupBy("file_name", event_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    totals.write.mode("errorifexists" if first else "append").parquet(table)


def restated_daily_sales(daily_sales: DataFrame) -> DataFrame:
    """What each file changed: the sales of its dates before and after it, files in name order."""
    earlier = Window.partitionBy("event_date").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("purchases", "revenue")]
    return daily_sales.select("*", *before).select(
        "file_name",
        "event_date",
        "purchases_before",
        (F.col("purchases_before") + F.col("purchases")).alias("purchases_after"),
        F.col("revenue_before").cast("double").alias("revenue_before"),
        (F.col("revenue_before") + F.col("revenue")).cast("double").alias("revenue_after"),
    )
