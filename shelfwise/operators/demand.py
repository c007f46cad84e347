"""Demand per SKU from store order lines.

The aggregation runs as partial + final: each map task folds its lines to one
row per SKU before the shuffle, so a best-seller holding a third of all lines
costs one row per task, not a hot reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date


def has_sku(orders: DataFrame):
    """Order lines whose SKU is neither null nor empty (compared exactly)."""
    return F.col("sku_id").isNotNull() & (F.col("sku_id") != "")


def _demand(orders: DataFrame, keys: list[str]) -> DataFrame:
    return (
        orders.where(has_sku(orders))
        .groupBy(*keys)
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("total_demand"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .where(F.col("total_demand") > 0)
    )


def daily_demand(orders: DataFrame, date: str | _dt.date) -> DataFrame:
    """Units ordered per SKU on one order date, kept when the total is positive.

    ``order_count`` counts lines (repeats and null quantities included).
    The date filter is on the partition column, so it prunes the scan.
    """
    day = orders.where(F.col("order_date") == as_date(date))
    return _demand(day, ["sku_id"])


def daily_demand_all_dates(orders: DataFrame) -> DataFrame:
    """Positive demand per (order_date, SKU) for every date at once."""
    return _demand(orders, ["order_date", "sku_id"]).select("order_date", "sku_id", "total_demand", "order_count")


def demand_by_date(orders: DataFrame, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """Positive demand per (order_date, SKU) for an inclusive range of dates.

    The range filter is pushed to the scan, so only those dates are read.
    """
    days = orders.where((F.col("order_date") >= as_date(first)) & (F.col("order_date") <= as_date(last)))
    return daily_demand_all_dates(days)
