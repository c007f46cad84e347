"""Running totals over a whole table, without one task that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sinks.tables import stage


def with_running_totals(rows: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """``rows`` with their ``position`` from 1 and, per entry of ``totals``, the sum of a column up to and including each row.

    The rows are sorted into ranges, each range is summed by itself, and a
    table with one row per range adds what came before it.  ``order`` must
    tell all rows apart.
    """
    ranges, _ = stage(rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()), "ranges")
    sums = {"position": F.count(F.lit(1)), **{name: F.sum(column) for name, column in totals.items()}}
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranges.groupBy("range_no").agg(*[s.alias(f"before_{name}") for name, s in sums.items()])
    ends = ends.select("range_no", *[F.coalesce(F.sum(f"before_{name}").over(earlier), F.lit(0)).alias(f"before_{name}") for name in sums])
    inside = Window.partitionBy("range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranges.withColumns({f"inner_{name}": s.over(inside) for name, s in sums.items()}).join(F.broadcast(ends), "range_no")
    return out.select(*rows.columns, *[(F.col(f"inner_{name}") + F.col(f"before_{name}")).alias(name) for name in sums])
