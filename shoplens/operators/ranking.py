"""Sorted reports, top-k and bottom-k, overall and per group.

Ties are always broken by the key, ascending with NULL last, so results are
deterministic. A limited sort plans as ``TakeOrderedAndProject``: every task keeps its
own n best rows and only those reach the final merge, so no full sort or single-task
shuffle of the input happens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Iterable[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def ranking_order(metric: str, key: str | Iterable[str], descending: bool = True, metric_nulls_first: bool | None = None) -> list[Column]:
    """Sort columns: the metric in the given direction, then the key ascending, NULL last.

    By default a NULL metric sorts last when descending and first when ascending.
    """
    if metric_nulls_first is None:
        metric_nulls_first = not descending
    if descending:
        first = F.desc_nulls_first(metric) if metric_nulls_first else F.desc_nulls_last(metric)
    else:
        first = F.asc_nulls_first(metric) if metric_nulls_first else F.asc_nulls_last(metric)
    return [first] + [F.asc_nulls_last(k) for k in _keys(key)]


def rank_by(
    df: DataFrame,
    metric: str,
    key: str | Iterable[str],
    descending: bool = True,
    n: int | None = None,
    metric_nulls_first: bool | None = None,
) -> DataFrame:
    """Sort a report by ``metric`` with the key as tie-break; keep the first ``n`` rows."""
    out = df.orderBy(*ranking_order(metric, key, descending, metric_nulls_first))
    return out.limit(n) if n is not None else out


def top_k(df: DataFrame, metric: str, key: str | Iterable[str], n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest metric; ties at the cut are settled by the key."""
    return rank_by(df, metric, key, descending=True, n=n)


def bottom_k(df: DataFrame, metric: str, key: str | Iterable[str], n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest metric, NULL metrics first."""
    return rank_by(df, metric, key, descending=False, n=n, metric_nulls_first=True)


def top_k_per_group(
    df: DataFrame,
    group: str | Iterable[str],
    metric: str,
    key: str | Iterable[str],
    n: int = 10,
    rank_column: str = "rank",
) -> DataFrame:
    """The ``n`` best rows of every group, numbered 1..n without gaps or shared ranks.

    ``row_number`` with a ``<= n`` filter lets Spark apply a partial per-group limit
    before the shuffle (``WindowGroupLimit``), so a large group never travels whole.
    """
    window = Window.partitionBy(*_keys(group)).orderBy(*ranking_order(metric, key, descending=True))
    ranked = df.withColumn(rank_column, F.row_number().over(window))
    return ranked.where(F.col(rank_column) <= F.lit(n))


def rows_below(df: DataFrame, value: str, stretches: int = 200) -> DataFrame:
    """For every different value of a number column, how many rows have a smaller one (``below``).

    Exact, without sorting everything in one task: approximate quantiles, found first by a
    Spark job, cut the values into stretches of about equal size; rows are counted within
    each stretch and added to those of the stretches before it.
    """
    shares = [i / stretches for i in range(1, stretches)]
    cuts = df.agg(F.percentile_approx(value, shares, 10 * stretches)).first()[0] or []
    listed = F.lit(",".join(str(cut) for cut in sorted(set(cuts))))  # one literal plans faster than hundreds
    bounds = F.split(listed, ",").try_cast(f"array<{df.schema[value].dataType.simpleString()}>")
    stretch = F.size(F.filter(bounds, lambda bound: bound <= F.col(value)))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("rows")).withColumn("stretch", stretch)

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("rows").over(before.orderBy("stretch")), F.lit(0))
    offsets = counts.groupBy("stretch").agg(F.sum("rows").alias("rows")).select("stretch", earlier.alias("offset"))
    within = F.coalesce(F.sum("rows").over(before.partitionBy("stretch").orderBy(value)), F.lit(0))
    return counts.withColumn("within", within).join(F.broadcast(offsets), "stretch").select(
        value, (F.col("offset") + F.col("within")).alias("below")
    )
