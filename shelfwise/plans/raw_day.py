"""The whole day from raw files: land order files, read stock files, compute and publish supplier orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.plans import daily, ingest
from shelfwise.sinks.storage import exists
from shelfwise.sources.stock_files import read_stock_files
from shelfwise.tables import Tables

MODES = ("full", "ingest", "process")


def landed_orders(store: daily.ResultStore, date: str | _dt.date) -> DataFrame:
    """The order records landed for a date, as order lines."""
    zone = store.path("order_zone")
    if not exists(store.spark, f"{zone}/orders/date={date}"):
        raise ingest.NothingLandedError(f"no order record of {date} has been landed")
    records = ingest.read_order_zone(store.spark, zone).where(F.col("date") == as_date(date))
    return records.select("order_id", F.col("store_id").cast("string").alias("store_id"), "sku_id", "quantity", "order_timestamp",
                          F.col("date").cast("date").alias("order_date"))


def run_from_files(
    order_files: DataFrame, stock_files: DataFrame, masters: Tables, store: daily.ResultStore, date: str | _dt.date, run_ts, mode: str = "full"
) -> DataFrame | None:
    """Run a date from its raw files; returns its order lines, or None when only landing the files.

    ``mode`` is ``full``, ``ingest`` (land the order files only) or ``process``
    (work from what was landed before).  Landing and publishing both replace
    the date, so a repeated run changes nothing.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode}")
    if mode != "process":
        ingest.ingest_store_order_files(order_files, store.path("order_zone"), date)
    if mode == "ingest":
        return None
    stock = read_stock_files(stock_files.where(F.col("file_date") == as_date(date)))
    return daily.run_daily(masters.with_frames(store_orders=landed_orders(store, date), stock_snapshots=stock), store, date, run_ts)
