"""Registering the raw zone and master data in the session catalog.

The raw order zone (``date=D/store_id=S/``) and the stock zone
(``date=D/``) become partitioned external tables whose partitions are synced
with the folders; the four master tables are external tables over their
Parquet data; the two cleaning views are SQL views over them, written with
the same rules as the DataFrame operators.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.cells import ISO_DATE, ORDER_TIMESTAMP, WHOLE_NUMBER
from shelfwise.operators import catalog as catalog_ops
from shelfwise.operators import reports
from shelfwise.tables import MASTER_TABLES, table_path

log = logging.getLogger(__name__)

ORDERS_RAW_DDL = "order_id STRING, sku_id STRING, quantity INT, order_timestamp STRING, date DATE, store_id STRING"
STOCK_RAW_DDL = (
    "snapshot_date STRING, warehouse_id STRING, sku_id STRING, available_stock STRING, reserved_stock STRING, "
    "safety_stock STRING, date DATE"
)


def whole_number_sql(col: str) -> str:
    """The whole number a text column holds after trimming spaces, else null."""
    return f"CASE WHEN trim({col}) RLIKE r'{WHOLE_NUMBER}' THEN try_cast(trim({col}) AS INT) END"


ORDERS_CLEAN_SQL = f"""
SELECT order_id, store_id, sku_id, quantity,
       CASE WHEN order_timestamp RLIKE r'{ORDER_TIMESTAMP}'
            THEN try_cast(order_timestamp AS TIMESTAMP_NTZ) END AS order_timestamp,
       date AS order_date
FROM {{schema}}.orders_raw
WHERE sku_id IS NOT NULL
"""
STOCK_CLEAN_SQL = f"""
SELECT warehouse_id, sku_id, {whole_number_sql('available_stock')} AS available_stock, {whole_number_sql('reserved_stock')} AS reserved_stock,
       CASE WHEN snapshot_date RLIKE r'{ISO_DATE}' THEN try_cast(snapshot_date AS DATE) END AS stock_date
FROM {{schema}}.stock_raw
WHERE snapshot_date IS NOT NULL AND sku_id IS NOT NULL
"""

TABLE_NAMES = ["orders_raw", "stock_raw", *MASTER_TABLES]
VIEW_NAMES = ["orders_clean", "stock_clean"]


def use_schema(spark: SparkSession, schema: str) -> str:
    """Create ``schema`` if absent; fall back to ``default`` when that is refused."""
    try:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
        return schema
    except Exception as err:
        log.warning("cannot create schema %s (%s); using default", schema, err)
        return "default"


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")

    return norm(a) == norm(b)


def external_table(spark: SparkSession, name: str, spec: str, location: str) -> None:
    """Create an external table unless it exists at the same location.

    A table registered over another location is unregistered first;
    dropping an external table only removes the catalog entry, never data.
    """
    if spark.catalog.tableExists(name):
        loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").select("data_type").first()
        if loc is not None and _same_place(loc[0], location):
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} {spec} LOCATION '{location}'")


def register_catalog(spark: SparkSession, schema: str, orders_zone: str, stock_zone: str, master_root: str) -> DataFrame:
    """Register the eight names and sync partitions; returns (name, kind, row_count).

    Registering twice changes nothing: tables are created only when absent
    (or re-pointed when their folder moved), views are replaced with the
    same text and partition sync is idempotent.
    """
    s = use_schema(spark, schema)
    external_table(spark, f"`{s}`.orders_raw", f"({ORDERS_RAW_DDL}) USING parquet PARTITIONED BY (date, store_id)", orders_zone)
    external_table(spark, f"`{s}`.stock_raw", f"({STOCK_RAW_DDL}) USING parquet PARTITIONED BY (date)", stock_zone)
    for name in MASTER_TABLES:
        external_table(spark, f"`{s}`.{name}", "USING parquet", table_path(master_root, name))
    sync_partitions(spark, f"`{s}`.orders_raw")
    sync_partitions(spark, f"`{s}`.stock_raw")
    spark.sql(f"CREATE OR REPLACE VIEW `{s}`.orders_clean AS {ORDERS_CLEAN_SQL.replace('{schema}', f'`{s}`')}")
    spark.sql(f"CREATE OR REPLACE VIEW `{s}`.stock_clean AS {STOCK_CLEAN_SQL.replace('{schema}', f'`{s}`')}")
    return registered_counts(spark, s)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Make the catalog's partitions match the folders (adds new, drops vanished)."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def registered_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Row count visible through each registered name."""
    out = None
    for kind, names in (("table", TABLE_NAMES), ("view", VIEW_NAMES)):
        for name in names:
            row = spark.table(f"`{schema}`.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
            )
            out = row if out is None else out.unionByName(row)
    return out


def demo_reports(spark: SparkSession, schema: str, date: str, store_id: str, n: int = 10) -> DataFrame:
    """The catalog job's reports over the registered names, as (report, row_no, content).

    Row counts, a preview of orders of one store and date, the day's top
    products, stock per category and the primary-supplier report; each row
    is kept whole as JSON text so reports of different shapes share one
    result.
    """
    def t(name: str) -> DataFrame:
        return spark.table(f"`{schema}`.{name}")

    orders = t("orders_clean")
    stock = t("stock_raw").withColumnRenamed("date", "file_date")
    parts = {
        "row_counts": registered_counts(spark, schema),
        "preview_orders": reports.table_preview(
            t("orders_raw").where((F.col("date") == F.lit(date).cast("date")) & (F.col("store_id") == store_id)), 5
        ),
        "top_products": reports.top_products_of_day(orders, t("products"), date, n),
        "stock_by_category": reports.stock_by_category(stock, t("products"), date),
        "primary_suppliers": catalog_ops.primary_supplier_report(t("products"), t("product_supplier"), t("suppliers"), n),
    }
    out = None
    for report, df in parts.items():
        ordered = df.select(F.to_json(F.struct(*df.columns)).alias("content"))
        # Every report is short, so one task numbers its rows from 0 in their order.
        place = F.expr("cast(row_number() over (order by place) - 1 as bigint)")
        rows = ordered.withColumn("place", F.monotonically_increasing_id()).select(F.lit(report).alias("report"), place.alias("row_no"), "content")
        out = rows if out is None else out.unionByName(rows)
    return out
