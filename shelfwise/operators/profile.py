"""Dataset profiles: per warehouse, per product master, per table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import as_date, whole_number


def warehouse_stock_profile(stock: DataFrame, date: str | _dt.date) -> DataFrame:
    """Per warehouse on a file date: distinct SKUs, total available, total reserved."""
    day = stock.where(F.col("file_date") == as_date(date))
    sku = F.when(F.col("sku_id") != "", F.col("sku_id"))
    return day.groupBy("warehouse_id").agg(
        F.count_distinct(sku).alias("distinct_skus"),
        F.coalesce(F.sum(whole_number("available_stock", "bigint")), F.lit(0)).cast("bigint").alias("total_available"),
        F.coalesce(F.sum(whole_number("reserved_stock", "bigint")), F.lit(0)).cast("bigint").alias("total_reserved"),
    )


def product_profile(products: DataFrame) -> DataFrame:
    """One row: products, distinct categories, mean price and null prices."""
    return products.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("category").alias("categories"),
        F.avg(F.col("unit_price").cast("double")).alias("mean_price"),
        F.count_if(F.col("unit_price").isNull()).alias("null_prices"),
    )


def pack_size_distribution(products: DataFrame) -> DataFrame:
    """Products per stored pack size; null pack sizes left out, no default applied."""
    return products.where(F.col("pack_size").isNotNull()).groupBy("pack_size").agg(F.count(F.lit(1)).alias("products"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and comma-joined column names of each dataset."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def approx_distinct_skus_per_warehouse(stock: DataFrame) -> DataFrame:
    """Distinct SKUs per (file date, warehouse), exact for every group.

    Rows are first counted per SKU, which shrinks them map-side and spreads a
    large warehouse over all tasks; the SKUs are then counted per group.
    """
    keys = ["file_date", "warehouse_id"]
    per_sku = stock.groupBy(*keys, F.when(F.col("sku_id") != "", F.col("sku_id")).alias("sku")).agg(F.count(F.lit(1)).alias("n"))
    return per_sku.groupBy(*keys).agg(F.count("sku").alias("distinct_skus"), F.sum("n").alias("rows"))


def approx_top_skus(orders: DataFrame, n: int = 20) -> DataFrame:
    """Heavy-hitter SKUs by positive units over all dates.

    The per-SKU totals come from a partial + final aggregate (one row per SKU
    and map task crosses the shuffle, whatever the skew), so the reported
    estimates are exact sums; the top-n is a ``TakeOrderedAndProject``.
    """
    pos = orders.where(F.col("sku_id").isNotNull() & (F.col("sku_id") != "") & (F.col("quantity") > 0))
    totals = pos.groupBy("sku_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("est_units"))
    top = totals.orderBy(F.col("est_units").desc(), "sku_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("est_units").desc(), "sku_id")).cast("int").alias("rank"),
        "sku_id",
        "est_units",
    )
