"""Sales and stock reports, previews and row counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.operators.demand import has_sku
from shelfwise.operators.stock import stock_clean


def top_products_of_day(orders: DataFrame, products: DataFrame, date: str | _dt.date, n: int = 10) -> DataFrame:
    """The day's ``n`` best-selling catalog products by units (ties: smaller sku_id).

    Lines are summed per SKU before the product join, so the join sees one
    row per SKU; the top-n is a ``TakeOrderedAndProject``.
    """
    day = orders.where((F.col("order_date") == as_date(date)) & F.col("sku_id").isNotNull())
    per_sku = day.groupBy("sku_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("total_vendu"))
    named = per_sku.join(products.select("sku_id", "product_name"), "sku_id")
    return (
        named.groupBy("sku_id", "product_name")
        .agg(F.sum("total_vendu").alias("total_vendu"))
        .orderBy(F.col("total_vendu").desc_nulls_last(), "sku_id")
        .limit(n)
        .select("sku_id", "product_name", "total_vendu")
    )


def top_skus_by_store(orders: DataFrame, date: str | _dt.date, n: int = 10) -> DataFrame:
    """Per store, its ``n`` best-selling SKUs of the day, ranked 1 to n.

    The rank filter becomes a ``WindowGroupLimit`` that trims each partition
    before the window sort.
    """
    day = orders.where((F.col("order_date") == as_date(date)) & has_sku(orders))
    totals = day.groupBy("store_id", "sku_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"))
    w = Window.partitionBy("store_id").orderBy(F.col("total_quantity").desc_nulls_last(), F.col("sku_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("store_id", F.col("rank").cast("int").alias("rank"), "sku_id", "total_quantity")
    )


def stock_by_category(stock: DataFrame, products: DataFrame, date: str | _dt.date) -> DataFrame:
    """Available and reserved stock per category on a snapshot date, largest first."""
    # The text filter is the same one in a form that reaches the scan.
    day = stock.where(F.col("snapshot_date") == as_date(date).cast("string"))
    clean = stock_clean(day).where(F.col("stock_date") == as_date(date))
    per_sku = clean.groupBy("sku_id").agg(
        F.sum(F.col("available_stock").cast("bigint")).alias("a"),
        F.sum(F.col("reserved_stock").cast("bigint")).alias("r"),
    )
    return (
        per_sku.join(products.select("sku_id", "category"), "sku_id")
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("stock_disponible"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("stock_reserve"),
        )
        .orderBy(F.col("stock_disponible").desc(), F.col("category").asc_nulls_first())
    )


def table_preview(df: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` smallest rows ordered by every column, ascending, nulls first."""
    cols = list(columns) if columns else df.columns
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def table_counts(
    orders: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    links: DataFrame,
    safety_stock: DataFrame,
    date: str | _dt.date,
    store_id: str,
) -> DataFrame:
    """Row counts of raw, master and cleaned data, each a single aggregate.

    The order counts share one scan with conditional counts, as do the
    stock counts.
    """
    day = as_date(date)
    o = orders.agg(
        F.count(F.lit(1)).alias("orders_raw"),
        F.count_if(F.col("order_date") == day).alias("orders_raw_date"),
        F.count_if((F.col("order_date") == day) & (F.col("store_id") == F.lit(store_id))).alias("orders_raw_date_store"),
        F.count_if(F.col("sku_id").isNotNull()).alias("orders_clean"),
    )
    s = stock.agg(
        F.count(F.lit(1)).alias("stock_raw"),
        F.count_if(F.col("file_date") == day).alias("stock_raw_date"),
        F.count_if(F.col("snapshot_date").isNotNull() & F.col("sku_id").isNotNull()).alias("stock_clean"),
    )
    ps = links.agg(
        F.count(F.lit(1)).alias("product_supplier"),
        F.count_if(F.col("is_primary")).alias("product_supplier_primary"),
    )

    def melt(df: DataFrame) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("row_count")) for c in df.columns])).alias("x")
        ).select("x.name", "x.row_count")

    singles = [
        melt(products.agg(F.count(F.lit(1)).alias("products"))),
        melt(suppliers.agg(F.count(F.lit(1)).alias("suppliers"))),
        melt(safety_stock.agg(F.count(F.lit(1)).alias("safety_stock"))),
    ]
    out = melt(o).unionByName(melt(s)).unionByName(melt(ps))
    for df in singles:
        out = out.unionByName(df)
    return out
