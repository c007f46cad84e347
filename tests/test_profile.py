"""The approximate profiles against exact counts."""

import os

from pyspark.sql import functions as F

from shelfwise.operators import profile
from shelfwise.tables import read_table
from tests.conftest import data_dir


def test_distinct_skus_within_tolerance(spark):
    stock = read_table(spark, os.path.join(data_dir(), "sf0.1"), "stock_snapshots")
    est = profile.approx_distinct_skus_per_warehouse(stock)
    exact = stock.groupBy("file_date", "warehouse_id").agg(
        F.count_distinct(F.when(F.col("sku_id") != "", F.col("sku_id"))).alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, ["file_date", "warehouse_id"]).collect()
    assert rows and all(r["rows"] == r["n"] for r in rows)
    within = [abs(r["distinct_skus"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(r["distinct_skus"] == r["exact"] for r in rows if r["exact"] < 100)


def test_small_groups_are_exact(spark):
    rows = [("2025-12-02", "WH00", f"SKU{i}", "1", "1", None) for i in range(99)] + [("2025-12-02", "WH00", "", "1", "1", None)]
    stock = spark.createDataFrame(rows, "snapshot_date string, warehouse_id string, sku_id string, available_stock string, "
                                  "reserved_stock string, safety_stock string").withColumn("file_date", F.to_date(F.lit("2025-12-02")))
    r = profile.approx_distinct_skus_per_warehouse(stock).collect()[0]
    assert (r["distinct_skus"], r["rows"]) == (99, 100)


def test_heavy_hitters_cover_two_percent(spark):
    orders = read_table(spark, os.path.join(data_dir(), "sf0.01"), "store_orders")
    pos = orders.where((F.col("sku_id") != "") & (F.col("quantity") > 0))
    totals = pos.groupBy("sku_id").agg(F.sum("quantity").alias("t"))
    grand = totals.agg(F.sum("t")).first()[0]
    heavy = {r["sku_id"]: r["t"] for r in totals.where(F.col("t") > 0.02 * grand).collect()}
    got = {r["sku_id"]: r["est_units"] for r in profile.approx_top_skus(orders, 20).collect()}
    assert set(heavy) <= set(got)
    assert all(abs(got[k] - v) <= 0.01 * v for k, v in heavy.items())
