"""Names and readers of the input tables.

Every table is one Parquet dataset under a root folder, ``<root>/<name>.parquet``.
The root is always an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCTS = "products"
SUPPLIERS = "suppliers"
PRODUCT_SUPPLIER = "product_supplier"
SAFETY_STOCK = "safety_stock"
STORE_ORDERS = "store_orders"
STOCK_SNAPSHOTS = "stock_snapshots"
LANDING_FILES = "landing_files"
PLACED_ORDERS = "placed_orders"
DEMAND_HISTORY = "demand_history"

MASTER_TABLES = (PRODUCTS, SUPPLIERS, PRODUCT_SUPPLIER, SAFETY_STOCK)
INPUT_TABLES = (STORE_ORDERS, STOCK_SNAPSHOTS, PRODUCTS, SUPPLIERS, PRODUCT_SUPPLIER, SAFETY_STOCK)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def with_frames(self, **frames: DataFrame) -> Tables:
        """The same tables, with some of them given as DataFrames."""
        out = Tables(self.spark, self.root)
        out.__dict__.update(frames)
        return out
