"""The demand audit: every demanded SKU, with or without a catalog row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_timestamp
from shelfwise.operators.demand import daily_demand_all_dates

AUDIT_COLUMNS = [
    "calculation_date",
    "sku_id",
    "total_demand",
    "available_stock",
    "net_demand",
    "net_demand_after_reserved",
    "final_order_quantity",
    "calculated_at",
]


def demand_audit(inputs: DataFrame, run_ts: str | _dt.datetime) -> DataFrame:
    """One audit row per demanded SKU of the date; no cap on the count.

    ``inputs`` is the replenishment input frame (all demanded SKUs).
    ``net_demand`` ignores reservations, as the stored audit always did;
    ``net_demand_after_reserved`` is the figure ordering uses.
    ``final_order_quantity`` is the SKU's ordered quantity, or 0 when it has
    no order line (no primary supplier, or no shortfall).
    """
    zero = F.lit(0).cast("bigint")
    return inputs.select(
        F.col("order_date").alias("calculation_date"),
        "sku_id",
        F.col("demand").alias("total_demand"),
        "available_stock",
        F.greatest(zero, F.col("demand") + F.col("safety_stock") - F.col("available_stock")).alias("net_demand"),
        F.col("net_demand").alias("net_demand_after_reserved"),
        F.when(F.col("needs_order"), F.col("order_quantity")).otherwise(zero).alias("final_order_quantity"),
        as_timestamp(run_ts).alias("calculated_at"),
    )


def demand_audit_top(audit: DataFrame, n: int = 200) -> DataFrame:
    """The audit capped to the ``n`` most demanded SKUs (ties: smaller sku_id)."""
    return audit.orderBy(F.col("total_demand").desc(), F.col("sku_id")).limit(n)


def demand_audit_reconciliation(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored audit demand against demand recomputed from the order lines.

    Demand is recomputed for every date in one aggregate, then joined on
    (date, SKU).  The scan is bounded by the first and last date the history
    holds, so order lines are summed where they are read, before any shuffle.
    """
    first, last = history.agg(F.min("calculation_date"), F.max("calculation_date")).first()
    lines = orders.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    recomputed = daily_demand_all_dates(lines).select(
        F.col("order_date").alias("calculation_date"), "sku_id", F.col("total_demand").alias("recomputed_demand")
    )
    out = history.select("calculation_date", "sku_id", F.col("total_demand").cast("bigint").alias("stored_demand")).join(
        recomputed, ["calculation_date", "sku_id"], "left"
    )
    diff = F.col("stored_demand") - F.col("recomputed_demand")
    return out.select(
        "calculation_date",
        "sku_id",
        "stored_demand",
        "recomputed_demand",
        diff.alias("difference"),
        F.coalesce(diff == 0, F.lit(False)).alias("matches"),
    )
