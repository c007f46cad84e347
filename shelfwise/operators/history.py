"""Reports over the stored supplier orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import as_date


def read_stored_orders(placed: DataFrame, date: str | _dt.date) -> DataFrame:
    """Stored supplier order lines of one date, unchanged."""
    return placed.where(F.col("order_date") == as_date(date))


def stored_order_count(placed: DataFrame, date: str | _dt.date) -> DataFrame:
    """One row: stored lines and distinct suppliers of one date (0 when none)."""
    return read_stored_orders(placed, date).agg(
        F.count(F.lit(1)).alias("stored_lines"),
        F.count_distinct("supplier_id").alias("suppliers"),
    ).select(as_date(date).alias("order_date"), "stored_lines", "suppliers")


def supplier_order_history(placed: DataFrame) -> DataFrame:
    """Per supplier and date: lines, units, lines sent, first and last generation time."""
    return placed.groupBy("supplier_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count_if(F.col("status") == "SENT").alias("sent"),
        F.min("generated_at").alias("first_generated_at"),
        F.max("generated_at").alias("last_generated_at"),
    )


def order_change_set(placed: DataFrame, lines: DataFrame, date: str | _dt.date) -> DataFrame:
    """What a day's new order lines change in the stored orders, per (supplier, SKU)."""
    old = read_stored_orders(placed, date).select(
        "supplier_id", "sku_id", F.col("quantity").cast("bigint").alias("old_quantity"), F.lit(True).alias("_old")
    )
    new = lines.select(
        "supplier_id", "sku_id", F.col("order_quantity").cast("bigint").alias("new_quantity"), F.lit(True).alias("_new")
    )
    j = old.join(new, ["supplier_id", "sku_id"], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("INSERT"))
        .when(F.col("_new").isNull(), F.lit("REMOVE"))
        .when(~F.col("old_quantity").eqNullSafe(F.col("new_quantity")), F.lit("UPDATE"))
        .otherwise(F.lit("SAME"))
    )
    return j.select("supplier_id", "sku_id", change.alias("change"), "old_quantity", "new_quantity")


def exception_history(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Stored exceptions per run date and type, with their share of the audited SKUs.

    Run dates are those with exceptions or an audit.  Every type has a row on
    every run date, so a clean run differs from a day without a run.
    ``change`` compares with the previous run date.
    """
    audited = history.groupBy(F.col("calculation_date").alias("date")).agg(F.count_distinct("sku_id").alias("audited_skus"))
    found = stored.groupBy("date", "exception_type").agg(F.count("*").alias("exceptions"), F.count_distinct("sku_id").alias("skus"))
    dates = found.select("date").union(audited.select("date")).where("date is not null").distinct()
    types = found.select("exception_type").where("exception_type is not null").distinct()
    previous = F.lag("exceptions").over(Window.partitionBy("exception_type").orderBy("date"))
    return (
        dates.crossJoin(types)
        .join(found, ["date", "exception_type"], "left")
        .join(audited, "date", "left")
        .fillna(0, ["exceptions", "skus", "audited_skus"])
        .select(
            "date", "exception_type", "exceptions", "skus", "audited_skus",
            F.try_divide("skus", "audited_skus").alias("share"),
            (F.col("exceptions") - previous).alias("change"),
        )
    )
