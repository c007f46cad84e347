"""Warehouse stock: typing the text snapshot cells and collapsing to one row per SKU."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, iso_date, whole_number

# Stock assumed when a SKU has no usable stock row.
DEFAULT_AVAILABLE = 50
DEFAULT_RESERVED = 0
DEFAULT_SAFETY = 10

STOCK_TEXT_COLUMNS = ["snapshot_date", "warehouse_id", "sku_id", "available_stock", "reserved_stock", "safety_stock"]


def _usable_sku():
    return F.col("sku_id").isNotNull() & (F.col("sku_id") != "")


def read_stock_snapshots(stock: DataFrame) -> DataFrame:
    """Typed stock rows: every row kept, bad cells null, no defaults applied."""
    return stock.select(
        F.col("file_date").alias("stock_date"),
        iso_date("snapshot_date").alias("snapshot_date"),
        "warehouse_id",
        "sku_id",
        whole_number("available_stock").alias("available_stock"),
        whole_number("reserved_stock").alias("reserved_stock"),
        whole_number("safety_stock").alias("safety_stock"),
    )


def stock_clean(stock: DataFrame) -> DataFrame:
    """Rows with a snapshot date and a SKU, dated by the snapshot's own text date."""
    return stock.where(F.col("snapshot_date").isNotNull() & F.col("sku_id").isNotNull()).select(
        "warehouse_id",
        "sku_id",
        whole_number("available_stock").alias("available_stock"),
        whole_number("reserved_stock").alias("reserved_stock"),
        iso_date("snapshot_date").alias("stock_date"),
    )


def stock_snapshot_day(stock: DataFrame, date: str | _dt.date) -> DataFrame:
    """One file date's rows with a usable SKU, quantities typed; repeats kept."""
    return stock.where((F.col("file_date") == as_date(date)) & _usable_sku()).select(
        "warehouse_id",
        "sku_id",
        whole_number("available_stock").alias("available_stock"),
        whole_number("reserved_stock").alias("reserved_stock"),
        whole_number("safety_stock").alias("safety_stock"),
    )


def safety_levels(safety_stock: DataFrame) -> DataFrame:
    """Master safety level per SKU, summed over warehouses; null when all levels are null."""
    return safety_stock.groupBy("sku_id").agg(F.sum(F.col("safety_stock_level").cast("bigint")).alias("master_safety"))


def _in_dates(col: str, date):
    """Filter on a date column for one date, an inclusive (first, last) range, or all dates (None)."""
    if date is None:
        return F.lit(True)
    if isinstance(date, tuple):
        return (F.col(col) >= as_date(date[0])) & (F.col(col) <= as_date(date[1]))
    return F.col(col) == as_date(date)


def snapshot_totals(stock: DataFrame, date) -> DataFrame:
    """Per (file date, SKU): sums over usable rows (both quantities numeric).

    ``date`` is one date or an inclusive (first, last) range.  Exact
    repeated rows count once.  ``usable_rows`` is 0 for a SKU whose rows are
    all unusable; the sums are then null.
    """
    # Hash the rows by (file date, SKU) once: the de-duplication and the
    # per-SKU aggregate both run on that partitioning, one shuffle in all.
    day = (
        stock.where(_in_dates("file_date", date) & _usable_sku())
        .select("file_date", *STOCK_TEXT_COLUMNS)
        .repartition("file_date", "sku_id")
        .distinct()
    )
    typed = day.select(
        "file_date",
        "sku_id",
        "warehouse_id",
        whole_number("available_stock", "bigint").alias("a"),
        whole_number("reserved_stock", "bigint").alias("r"),
        whole_number("safety_stock", "bigint").alias("s"),
    ).withColumn("usable", F.col("a").isNotNull() & F.col("r").isNotNull())
    return typed.groupBy("file_date", "sku_id").agg(
        F.count_if("usable").alias("usable_rows"),
        F.sum(F.when(F.col("usable"), F.col("a"))).alias("available_sum"),
        F.sum(F.when(F.col("usable"), F.col("r"))).alias("reserved_sum"),
        F.sum(F.when(F.col("usable"), F.col("s"))).alias("safety_sum"),
        F.count_distinct(F.when(F.col("usable"), F.col("warehouse_id"))).alias("warehouses"),
    )


def resolve_stock(df: DataFrame) -> DataFrame:
    """Final stock columns from joined snapshot totals and master safety levels.

    Works for SKUs with no snapshot row at all (all totals null): they get
    the default quantities and the safety rule, and are flagged defaulted.
    """
    usable = F.coalesce(F.col("usable_rows"), F.lit(0)) > 0
    return (
        df.withColumn("stock_defaulted", ~usable)
        .withColumn("available_stock", F.when(usable, F.col("available_sum")).otherwise(F.lit(DEFAULT_AVAILABLE).cast("bigint")))
        .withColumn("reserved_stock", F.when(usable, F.col("reserved_sum")).otherwise(F.lit(DEFAULT_RESERVED).cast("bigint")))
        .withColumn(
            "safety_stock",
            F.coalesce(
                F.when(usable, F.col("safety_sum")),
                F.col("master_safety"),
                F.lit(DEFAULT_SAFETY).cast("bigint"),
            ),
        )
        .withColumn("warehouses", F.coalesce(F.col("warehouses"), F.lit(0).cast("bigint")))
        .drop("usable_rows", "available_sum", "reserved_sum", "safety_sum", "master_safety")
    )


def _with_master_safety(df: DataFrame, safety_stock: DataFrame | None) -> DataFrame:
    if safety_stock is None:
        return df.withColumn("master_safety", F.lit(None).cast("bigint"))
    return df.join(safety_levels(safety_stock), "sku_id", "left")


def stock_per_sku_sum(stock: DataFrame, safety_stock: DataFrame | None, date: str | _dt.date) -> DataFrame:
    """One stock figure per SKU of the file date, summing all warehouses.

    Safety stock: the snapshot's safety cells of usable rows if any, else the
    master levels summed per SKU, else 10.
    """
    totals = _with_master_safety(snapshot_totals(stock, date), safety_stock)
    return resolve_stock(totals).select(
        "sku_id", "available_stock", "reserved_stock", "safety_stock", "stock_defaulted", "warehouses"
    )


def known_stock(stock: DataFrame, safety_stock: DataFrame | None) -> DataFrame:
    """The stock figure of every SKU on every file date on which it has a usable row; no defaults."""
    totals = snapshot_totals(stock, None).where("usable_rows > 0")
    return resolve_stock(_with_master_safety(totals, safety_stock)).select(
        "file_date", "sku_id", (F.col("available_stock") - F.col("reserved_stock")).alias("free_stock"), "safety_stock"
    )


def stock_for_skus(skus: DataFrame, stock: DataFrame, safety_stock: DataFrame | None, date) -> DataFrame:
    """Stock for given (order_date, sku_id) rows, from the same date's snapshot.

    SKUs without a snapshot row still get a row with the defaults, which is
    what ordering and the audit need.  ``date`` bounds the snapshot scan to
    the dates of ``skus`` (one date or an inclusive range).
    """
    totals = snapshot_totals(stock, date).withColumnRenamed("file_date", "order_date")
    out = skus.join(totals, ["order_date", "sku_id"], "left")
    return resolve_stock(_with_master_safety(out, safety_stock))


def stock_per_sku_last(stock: DataFrame, date: str | _dt.date) -> DataFrame:
    """One row per SKU from its greatest warehouse id, as a single-row lookup did.

    Within that warehouse the greatest (available, reserved, safety) text
    triple wins.  A null quantity resets the row to the defaults.
    """
    day = stock.where((F.col("file_date") == as_date(date)) & _usable_sku())
    pick = day.groupBy("sku_id").agg(
        F.max(F.struct("warehouse_id", "available_stock", "reserved_stock", "safety_stock")).alias("w")
    )
    a = whole_number("w.available_stock", "bigint")
    r = whole_number("w.reserved_stock", "bigint")
    s = whole_number("w.safety_stock", "bigint")
    bad = a.isNull() | r.isNull()
    return pick.select(
        "sku_id",
        F.col("w.warehouse_id").alias("warehouse_id"),
        F.when(bad, F.lit(DEFAULT_AVAILABLE).cast("bigint")).otherwise(a).alias("available_stock"),
        F.when(bad, F.lit(DEFAULT_RESERVED).cast("bigint")).otherwise(r).alias("reserved_stock"),
        F.when(bad, F.lit(DEFAULT_SAFETY).cast("bigint")).otherwise(F.coalesce(s, F.lit(DEFAULT_SAFETY).cast("bigint"))).alias(
            "safety_stock"
        ),
        bad.alias("stock_defaulted"),
    )
