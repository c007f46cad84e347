"""Streamed order lines whose SKU has no known stock on their date.

A stock row may come long after the order lines it covers, so no watermark can
tell when a line is final.  Both streams therefore only land what matters, the
lines and the (date, SKU) pairs with stock, each exactly once across restarts;
the answer is what the two hold at the time of asking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import whole_number
from shelfwise.operators.demand import has_sku
from shelfwise.operators.spread import spread
from shelfwise.sinks.storage import exists
from shelfwise.streaming.changelog import batch_writer, read_all, run_until_caught_up, stream_path
from shelfwise.streaming.stock import STOCK_SCHEMA

LINE_SCHEMA = "order_id string, store_id string, sku_id string, quantity int, order_date date"
KNOWN_SCHEMA = "order_date date, sku_id string"


def _known(stock: DataFrame) -> DataFrame:
    usable = stock.where(has_sku(stock) & whole_number("available_stock", "bigint").isNotNull() & whole_number("reserved_stock", "bigint").isNotNull())
    return usable.select(F.col("file_date").alias("order_date"), "sku_id")


def _distinct_writer(path: str):
    write = batch_writer(path)
    return lambda batch, batch_id: write(spread(batch, *batch.columns).distinct(), batch_id)


def land_orders_and_stock(spark: SparkSession, orders: str, stock: str, out: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Land what arrived in the folders ``orders`` and ``stock`` since the last run."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, orders))
    run_until_caught_up(lines.where(has_sku(lines)).writeStream.foreachBatch(batch_writer(f"{out}/lines")), f"{checkpoint}/lines")
    rows = spark.readStream.schema(STOCK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, stock))
    run_until_caught_up(_known(rows).writeStream.foreachBatch(_distinct_writer(f"{out}/known")), f"{checkpoint}/known")


def orders_without_stock(spark: SparkSession, out: str) -> DataFrame:
    """Landed order lines for which no usable stock row of their SKU and date has landed so far."""
    lines, known = (
        read_all(spark, f"{out}/{name}", f"{schema}, batch_id long").drop("batch_id") if exists(spark, f"{out}/{name}") else spark.createDataFrame([], schema)
        for name, schema in (("lines", LINE_SCHEMA), ("known", KNOWN_SCHEMA))
    )
    keys = ["sku_id", "order_date"]
    # An anti join would be done before the lines are dealt to tasks of even size.
    looked_up = spread(lines, *keys).join(known.distinct().withColumn("known", F.lit(True)).hint("merge"), keys, "left")
    return looked_up.where("known is null").select("order_id", "store_id", "sku_id", "quantity", "order_date")
