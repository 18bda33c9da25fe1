"""Naming tables for SQL users and keeping a working set in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


def register_events(ev: DataFrame, name: str = "events") -> str:
    """Name ``ev`` as a session view so that users can query it with ``spark.sql``."""
    ev.createOrReplaceTempView(name)
    return name


@contextmanager
def working_set(df: DataFrame, columns: Iterable[str] | None = None) -> Iterator[DataFrame]:
    """Cache a projection for several actions, and release it on leaving the block.

    Filters applied to the cached frame no longer reach the file scan, so use this
    only when many reports read the same columns of a source that is costly to parse.
    """
    cached = (df.select(*columns) if columns is not None else df).cache()
    try:
        yield cached
    finally:
        cached.unpersist()
