"""Partitions whose size does not follow the size of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, *keys: str, size: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with equal keys in one partition, and about ``size`` rows in each.

    A grouping or join by the keys then needs no other shuffle, and the memory
    of a task stays the same however long the table gets.  Grouping where the
    rows are read would hold most rows of a file in memory: order lines
    compress to a few bytes each, so one task reads many millions.
    """
    return rows.repartition(max(1, -(-rows.count() // size)), *keys)
