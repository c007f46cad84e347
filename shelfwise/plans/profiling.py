"""The profiling job: raw zone, every store's orders, every warehouse's stock, master data.

Everything is returned in one long table (section, subject, metric,
value), each part computed by its own aggregate over the whole dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import whole_number
from shelfwise.operators import checks, profile


def _melt(df: DataFrame, section: str, subject: str | None) -> DataFrame:
    """Rows of (section, subject, metric, value) from a table of numeric metrics."""
    subj = F.col(subject).cast("string") if subject else F.lit("all")
    values = [c for c in df.columns if c != subject]
    keyed = df.select(subj.alias("subject"), *[F.col(c).cast("double").alias(c) for c in values])
    return keyed.unpivot(["subject"], values, "metric", "value").select(
        F.lit(section).alias("section"), "subject", "metric", "value"
    )


def store_order_profile(orders: DataFrame) -> DataFrame:
    """Per store over all dates: lines, distinct orders and SKUs, units, mean quantity.

    Lines are summed per store and order first, and SKUs per store apart from
    them, so no line is multiplied for the two distinct counts.
    """
    by_order = orders.groupBy("store_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("units"), F.count("quantity").alias("counted")
    )
    totals = by_order.groupBy("store_id").agg(
        F.sum("lines").alias("lines"), F.count("order_id").alias("orders"), F.lit(0).cast("bigint").alias("skus"), F.sum("units").alias("units"), F.sum("counted").alias("counted")
    )
    held = orders.select("store_id", "sku_id").where("sku_id != ''").distinct().groupBy("store_id").agg(F.count(F.lit(1)).alias("skus"))
    skus = held.selectExpr("store_id", "0L as lines", "0L as orders", "skus", "cast(null as bigint) as units", "0L as counted")
    both = totals.union(skus).groupBy("store_id").agg(*[F.sum(c).alias(c) for c in totals.columns[1:]])
    return both.select("store_id", "lines", "orders", "skus", "units", F.expr("units / nullif(counted, 0)").alias("mean_quantity"))


def warehouse_profile(stock: DataFrame) -> DataFrame:
    """Per warehouse over all file dates: rows, distinct SKUs, available and reserved totals."""
    return stock.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("sku_id") != "", F.col("sku_id"))).alias("distinct_skus"),
        F.sum(whole_number("available_stock", "bigint")).alias("total_available"),
        F.sum(whole_number("reserved_stock", "bigint")).alias("total_reserved"),
    )


def profile_raw_zone(files: DataFrame, orders: DataFrame, stock: DataFrame, products: DataFrame, shapes: dict) -> DataFrame:
    """The whole profile as (section, subject, metric, value) rows."""
    zone = checks.raw_zone_inventory(files)
    zone = zone.select(F.concat_ws("/", zone["order_date"].cast("string"), "store_id").alias("directory"), "files", "bytes")
    parts = [
        _melt(zone, "raw_zone", "directory"),
        _melt(store_order_profile(orders), "store_orders", "store_id"),
        _melt(warehouse_profile(stock), "warehouse_stock", "warehouse_id"),
        _melt(profile.product_profile(products), "products", None),
        _melt(profile.pack_size_distribution(products), "pack_sizes", "pack_size"),
        _melt(profile.table_shape(shapes).drop("column_names"), "table_shape", "table_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
