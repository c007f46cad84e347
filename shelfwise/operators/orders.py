"""Order-line cleaning and order-line quality reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, order_timestamp
from shelfwise.operators.spread import spread

ORDER_COLUMNS = ["order_id", "store_id", "sku_id", "quantity", "order_timestamp", "order_date"]


def orders_clean(orders: DataFrame) -> DataFrame:
    """Lines with a SKU; the timestamp text typed (null when malformed)."""
    return orders.where(F.col("sku_id").isNotNull()).select(
        "order_id",
        "store_id",
        "sku_id",
        "quantity",
        order_timestamp("order_timestamp").alias("order_timestamp"),
        "order_date",
    )


def orders_for_store_day(orders: DataFrame, date: str | _dt.date, store_id: str) -> DataFrame:
    """Every line of one store on one date, unchanged."""
    return orders.where((F.col("order_date") == as_date(date)) & (F.col("store_id") == F.lit(store_id))).select(
        *ORDER_COLUMNS
    )


def order_line_quarantine(orders: DataFrame, products: DataFrame, date: str | _dt.date) -> DataFrame:
    """Lines of a date that cannot count as clean demand, with their reasons.

    The catalog lookup is a left join against distinct product SKUs (the
    dimension side, one row per product), so order lines are never collected
    or grouped; a hot SKU only flows through the join.
    """
    day = orders.where(F.col("order_date") == as_date(date)).select(*ORDER_COLUMNS)
    known = products.select(F.col("sku_id").alias("_known")).distinct()
    j = day.join(known, day["sku_id"] == known["_known"], "left")
    sku = F.col("sku_id")
    reasons = F.array_compact(
        F.array(
            F.when(sku.isNull(), F.lit("NULL_SKU")),
            F.when(sku == "", F.lit("EMPTY_SKU")),
            F.when((sku != "") & F.col("_known").isNull(), F.lit("UNKNOWN_SKU")),
            F.when(F.col("quantity").isNull(), F.lit("NULL_QUANTITY")),
            F.when(F.col("quantity") <= 0, F.lit("NON_POSITIVE_QUANTITY")),
            F.when(order_timestamp("order_timestamp").isNull(), F.lit("BAD_TIMESTAMP")),
        )
    )
    return j.select(*ORDER_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def late_order_lines(orders: DataFrame) -> DataFrame:
    """Per order date: lines, late lines, distinct late orders and the largest lag."""
    ts = order_timestamp("order_timestamp")
    lag = F.datediff(F.col("order_date"), F.to_date(ts))
    late = lag > 0
    return (
        orders.select("order_date", "order_id", F.when(late, lag).alias("lag"))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("lag").alias("late_lines"),
            F.count_distinct(F.when(F.col("lag").isNotNull(), F.col("order_id"))).alias("late_orders"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def duplicate_order_lines(orders: DataFrame) -> DataFrame:
    """Distinct lines occurring at least twice, with their number of copies.

    Grouping by all six columns treats nulls as equal.  Few lines are repeated,
    so lines are dealt to tasks before they are counted.
    """
    return (
        spread(orders.select(*ORDER_COLUMNS), *ORDER_COLUMNS)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
