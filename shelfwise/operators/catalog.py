"""The orderable catalog: products joined to their primary supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import pack_or_one

# Ordering defaults for missing master values.
DEFAULT_MIN_ORDER = 0
DEFAULT_LEAD_TIME_DAYS = 7

CATALOG_COLUMNS = [
    "sku_id",
    "supplier_id",
    "product_name",
    "supplier_name",
    "unit_price",
    "pack_size",
    "min_order_quantity",
    "lead_time_days",
]


def _primary_links(products: DataFrame, links: DataFrame, suppliers: DataFrame) -> DataFrame:
    primary = links.where(F.col("is_primary")).select("sku_id", "supplier_id", "lead_time_days")
    return (
        primary.join(products.select("sku_id", "product_name", "unit_price", "pack_size", "min_order_quantity"), "sku_id")
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    )


def primary_supplier_catalog(products: DataFrame, links: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per primary link with a known product and supplier, defaults filled in."""
    return _primary_links(products, links, suppliers).select(
        "sku_id",
        "supplier_id",
        "product_name",
        "supplier_name",
        "unit_price",
        pack_or_one(F.col("pack_size")).alias("pack_size"),
        F.coalesce("min_order_quantity", F.lit(DEFAULT_MIN_ORDER)).cast("int").alias("min_order_quantity"),
        F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS)).cast("int").alias("lead_time_days"),
    )


def one_supplier_per_sku(catalog: DataFrame) -> DataFrame:
    """The catalog reduced to one row per SKU: the greatest supplier id wins.

    ``primary_count`` is the number of catalog rows the SKU had.
    """
    rest = [c for c in CATALOG_COLUMNS if c != "sku_id"]
    return catalog.groupBy("sku_id").agg(
        F.max(F.struct(*rest)).alias("c"),
        F.count(F.lit(1)).alias("primary_count"),
    ).select("sku_id", *[F.col(f"c.{c}").alias(c) for c in rest], "primary_count")


def primary_supplier_report(products: DataFrame, links: DataFrame, suppliers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` primary links in (sku_id, supplier_id) order, raw lead time kept."""
    return (
        _primary_links(products, links, suppliers)
        .select("sku_id", "supplier_id", "product_name", "supplier_name", "lead_time_days")
        .orderBy("sku_id", "supplier_id")
        .limit(n)
    )
