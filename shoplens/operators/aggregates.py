"""Grouped and global aggregates.

Each is one ``groupBy``/``agg``, so Spark aggregates partially on the map side before
the shuffle; a hot key (one product or category holding a large share of the rows)
is reduced to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import revenue


def count_by(df: DataFrame, key: str | Iterable[str], counted: str | None = None, alias: str = "n") -> DataFrame:
    """Per key, the number of non-NULL values of ``counted``; all rows when it is None.

    Which column is counted matters: counting the key itself gives the NULL key a
    count of 0, counting another column keeps the NULL key's real size.
    """
    keys = [key] if isinstance(key, str) else list(key)
    measure = F.count(F.col(counted)) if counted is not None else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(alias))


def sum_by(df: DataFrame, key: str | Iterable[str], value: str = "price", alias: str = "revenue") -> DataFrame:
    """Per key, the exact sum of ``value`` as double; NULL for a group of NULLs only."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(revenue(value).alias(alias))


def distinct_counts(df: DataFrame, columns: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of each column.

    ``columns`` maps output names to input columns, or lists input columns that keep
    their names.
    """
    named = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    return df.agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in named.items()])


def type_counts(column: str = "event_type", **names: str) -> list[Column]:
    """Aggregate columns counting rows whose ``column`` equals a value, one per value.

    ``type_counts(views="view", carts="cart")`` gives ``count_if`` columns named
    ``views`` and ``carts``; use them in any ``agg``.
    """
    return [F.count_if(F.col(column) == F.lit(value)).alias(name) for name, value in names.items()]


def counts_for(df: DataFrame, column: str, values: Mapping[str, str]) -> DataFrame:
    """One row with the frequency of each named value of ``column``."""
    return df.agg(*type_counts(column, **values))


def grouped_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of a number column per key: ``key, rows, median``; NULL values are left out.

    Equal values are counted before the shuffle, and the middle is found by a running total in
    value order, which spills to disk where a median held in memory would not fit.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(key)
    upto = F.sum("n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select("*", upto.alias("upto"), F.sum("n").over(group).alias("rows"))
    before = F.col("upto") - F.col("n")
    middle = [F.call_function("div", F.col("rows") + F.lit(more), F.lit(2)) for more in (1, 2)]
    held = [F.max(F.when((before < place) & (place <= F.col("upto")), F.col(value))).cast("double") for place in middle]
    return placed.groupBy(key).agg(F.first("rows").alias("rows"), ((held[0] + held[1]) / F.lit(2.0)).alias("median"))
