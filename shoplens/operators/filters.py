"""Row filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def where_equal(df: DataFrame, **pairs: object) -> DataFrame:
    """Keep rows where every named column equals its literal; NULL never matches.

    ``where_equal(ev, event_type="purchase", category_code="electronics.smartphone")``
    is one conjunction, which Catalyst pushes into the Parquet scan.
    """
    if not pairs:
        return df
    condition = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in pairs.items()])
    return df.where(condition)


def of_type(df: DataFrame, event_type: str) -> DataFrame:
    """Events of one type, compared exactly (case and spaces matter)."""
    return where_equal(df, event_type=event_type)
