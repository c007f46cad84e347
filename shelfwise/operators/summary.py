"""Run summary and per-supplier order documents."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, as_timestamp


def run_summary(lines: DataFrame, date: str | _dt.date) -> DataFrame:
    """One row: lines, distinct suppliers, value, files (two per supplier), means."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(18,2)").alias("total_value"),
        F.avg(F.col("total_price").cast("double")).alias("mean_line_value"),
        F.avg(F.col("order_quantity").cast("double")).alias("mean_quantity"),
    ).select(
        as_date(date).alias("order_date"),
        "lines",
        "suppliers",
        "total_value",
        (F.col("suppliers") * 2).alias("files"),
        "mean_line_value",
        "mean_quantity",
    )


def supplier_documents(lines: DataFrame, run_ts: str | _dt.datetime) -> DataFrame:
    """One nested document per supplier and date, items sorted by SKU.

    A document holds one supplier's lines for one day; its size is bounded by
    the catalog's SKUs of that supplier, not by the order volume.
    """
    item = F.struct(*[F.col(c) for c in lines.columns if c not in ("supplier_id", "order_date")])
    return lines.groupBy("supplier_id", "order_date").agg(
        F.first("supplier_name").alias("supplier_name"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("total_price").cast("decimal(18,2)").alias("total_value"),
        F.sort_array(F.collect_list(F.struct(F.col("sku_id").alias("_k"), item.alias("_v")))).alias("_items"),
    ).select(
        "supplier_id",
        "supplier_name",
        "order_date",
        "total_items",
        "total_value",
        as_timestamp(run_ts).alias("generated_at"),
        F.transform("_items", lambda x: x["_v"]).alias("items"),
    )
