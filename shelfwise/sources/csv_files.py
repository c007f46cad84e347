"""CSV readers for master data, with explicit schemas.

Schemas bind by position in Spark's CSV reader, so ``enforceSchema`` is off:
a file whose header does not match the schema fails the read instead of
silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MASTER_SCHEMAS = {
    "products": "sku_id string, product_name string, category string, unit_price decimal(10,2), pack_size int, "
    "min_order_quantity int",
    "suppliers": "supplier_id string, supplier_name string",
    "product_supplier": "sku_id string, supplier_id string, lead_time_days int, is_primary boolean",
    "safety_stock": "sku_id string, warehouse_id string, safety_stock_level int",
}
READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_master_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One master table from CSV files with a header, typed by its schema."""
    return spark.read.schema(MASTER_SCHEMAS[table]).options(**READ_OPTIONS).csv(path)
