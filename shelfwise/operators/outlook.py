"""Where stock falls short and when orders arrive: reports for planning ahead."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, whole_number
from shelfwise.operators.catalog import DEFAULT_LEAD_TIME_DAYS, one_supplier_per_sku, primary_supplier_catalog
from shelfwise.operators.demand import daily_demand_all_dates
from shelfwise.operators.stock import DEFAULT_AVAILABLE, DEFAULT_RESERVED, stock_per_sku_sum

STOCK_CELLS = ["snapshot_date", "warehouse_id", "sku_id", "available_stock", "reserved_stock", "safety_stock", "file_date"]


def free_stock_and_levels(stock: DataFrame, safety_stock: DataFrame) -> DataFrame:
    """Free stock of a SKU in a warehouse with the level declared for exactly that pair, per file date.

    Exact repeated rows count once; rows without both quantities are skipped.
    The rows are shuffled once, for removing repeats and summing alike.
    """
    key = ["file_date", "warehouse_id", "sku_id"]
    rows = stock.where("sku_id != ''").select(*STOCK_CELLS).repartition(*key).distinct()
    free = whole_number("available_stock", "bigint") - whole_number("reserved_stock", "bigint")
    totals = rows.select(*key, free.alias("free")).where("free is not null").groupBy(*key).agg(F.sum("free").alias("free_stock"))
    levels = safety_stock.groupBy("sku_id", "warehouse_id").agg(F.max("safety_stock_level").alias("safety_level"))
    return totals.join(levels, ["sku_id", "warehouse_id"]).select(*key, "free_stock", "safety_level")


def warehouse_stock_below_safety(stock: DataFrame, safety_stock: DataFrame) -> DataFrame:
    """Where a warehouse's free stock of a SKU lies below its own safety level, per file date."""
    return free_stock_and_levels(stock, safety_stock).where("free_stock < safety_level").withColumn("shortage", F.col("safety_level") - F.col("free_stock"))


def stockout_before_delivery(
    orders: DataFrame, stock: DataFrame, safety_stock: DataFrame, products: DataFrame, links: DataFrame, suppliers: DataFrame,
    date: str | _dt.date,
) -> DataFrame:
    """SKUs whose free stock, at their average demand up to ``date``, ends before a new order could arrive.

    Stock and lead time are compared as whole numbers, so equality is exact
    and gives no row.  A SKU without stock rows has the default stock.
    """
    past = orders.where(F.col("order_date") <= as_date(date))
    days = past.agg(F.count_distinct("order_date").alias("days"))
    units = daily_demand_all_dates(past).groupBy("sku_id").agg(F.sum("total_demand").alias("units"))
    free = stock_per_sku_sum(stock, safety_stock, date).select("sku_id", (F.col("available_stock") - F.col("reserved_stock")).alias("free_stock"))
    catalog = one_supplier_per_sku(primary_supplier_catalog(products, links, suppliers)).select("sku_id", "supplier_id", "lead_time_days")
    return (
        units.join(catalog, "sku_id")
        .join(free, "sku_id", "left")
        .fillna(DEFAULT_AVAILABLE - DEFAULT_RESERVED, ["free_stock"])
        .crossJoin(F.broadcast(days))
        .where("free_stock * days < units * lead_time_days")
        .select(
            "sku_id", "supplier_id", "units", "days", "free_stock", "lead_time_days",
            (F.greatest("free_stock", F.lit(0)) * F.col("days") / F.col("units")).cast("double").alias("days_of_cover"),
        )
    )


def supplier_lead_time_calendar(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Every stored supplier order line with the date on which it should arrive."""
    lead = links.groupBy("sku_id", "supplier_id").agg(F.max("lead_time_days").alias("lead_time_days"))
    return (
        placed.join(lead, ["sku_id", "supplier_id"], "left")
        .fillna(DEFAULT_LEAD_TIME_DAYS, ["lead_time_days"])
        .select(F.date_add("order_date", F.col("lead_time_days")).alias("expected_date"), "supplier_id", "sku_id", "order_date",
                "order_id", "quantity", "status", "lead_time_days")
    )
