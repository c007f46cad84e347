"""Stock over time: what was known when a line was ordered, how long a SKU ran short, and who could have helped out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import order_timestamp
from shelfwise.operators.demand import daily_demand_all_dates, has_sku
from shelfwise.operators.outlook import free_stock_and_levels
from shelfwise.operators.stock import known_stock
from shelfwise.sinks.tables import stage


def stock_at_order_time(orders: DataFrame, stock: DataFrame, safety_stock: DataFrame) -> DataFrame:
    """Every order line with a SKU, and the stock last known on the day it was placed.

    The latest snapshot is looked up once per SKU and day, so a best-seller
    costs a lookup per day and not per line.  The lookups are stored before the
    lines are joined to them; then Spark can split the lines of one SKU.
    """
    placed_on = F.coalesce(order_timestamp("order_timestamp").cast("date"), F.col("order_date"))
    lines = orders.where(has_sku(orders)).select("order_id", "store_id", "sku_id", "quantity", placed_on.alias("placed_on"))
    known = known_stock(stock, safety_stock).select("sku_id", F.col("file_date").alias("day"), F.struct(F.col("file_date").alias("stock_date"), "free_stock").alias("found"))
    asked = lines.select("sku_id", F.col("placed_on").alias("day")).distinct().withColumn("found", F.lit(None).cast(known.schema["found"].dataType))
    until = Window.partitionBy("sku_id").orderBy("day", F.isnull("found")).rowsBetween(Window.unboundedPreceding, 0)
    answers = known.withColumn("asked", F.lit(False)).union(asked.withColumn("asked", F.lit(True))).withColumn("found", F.last("found", ignorenulls=True).over(until))
    stored, _ = stage(answers.where("asked and found is not null").select("sku_id", F.col("day").alias("placed_on"), "found.*"), "stock-lookups")
    return lines.join(stored, ["sku_id", "placed_on"], "left").select("order_id", "store_id", "sku_id", "quantity", "placed_on", "stock_date", "free_stock")


def understocked_periods(stock: DataFrame, safety_stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Runs of known dates on which a SKU's free stock lay below its safety stock, with the demand that fell into them."""
    by_date = Window.partitionBy("sku_id").orderBy("file_date")
    known = known_stock(stock, safety_stock).withColumn("short", F.col("free_stock") < F.col("safety_stock"))
    marked = known.select(
        "sku_id", "file_date", "short", F.lead("file_date").over(by_date).alias("next_date"), (F.col("short") & ~F.coalesce(F.lag("short").over(by_date), F.lit(False))).alias("begins")
    ).withColumn("period", F.count_if("begins").over(by_date))
    periods = marked.where("short").groupBy("sku_id", "period").agg(
        F.min("file_date").alias("first_date"), F.max("file_date").alias("last_date"), F.count(F.lit(1)).alias("short_dates"), F.max_by("next_date", "file_date").alias("recovered_on")
    )
    demand = daily_demand_all_dates(orders).select(F.col("sku_id").alias("demanded"), "order_date", "total_demand")
    inside = (F.col("sku_id") == F.col("demanded")) & F.col("order_date").between(F.col("first_date"), F.col("last_date"))
    keys = ["sku_id", "first_date", "last_date", "short_dates", "recovered_on"]
    return periods.join(demand, inside, "left").groupBy(*keys).agg(F.coalesce(F.sum("total_demand"), F.lit(0)).alias("units"))


def warehouse_transfers(stock: DataFrame, safety_stock: DataFrame) -> DataFrame:
    """Units that warehouses with a surplus of a SKU could send to those that lack it, per file date.

    Lacking and spare units are lined up by warehouse.  Each warehouse holds a
    range of both lines, and where two ranges overlap, units move.  A SKU and
    date has a few rows only, one per warehouse.
    """
    gap = F.col("safety_level") - F.col("free_stock")
    sized = free_stock_and_levels(stock, safety_stock).where(gap != 0).select("file_date", "sku_id", "warehouse_id", (gap > 0).alias("lacks"), F.abs(gap).alias("n"))
    lined = sized.withColumn("last", F.sum("n").over(Window.partitionBy("file_date", "sku_id", "lacks").orderBy("warehouse_id")))

    def side(lacks: bool, name: str) -> DataFrame:
        return lined.where(F.col("lacks") == lacks).select("file_date", "sku_id", F.col("warehouse_id").alias(f"{name}_warehouse"), (F.col("last") - F.col("n")).alias(f"{name}_first"), F.col("last").alias(f"{name}_last"))

    units = F.least("from_last", "to_last") - F.greatest("from_first", "to_first")
    return side(False, "from").join(side(True, "to"), ["file_date", "sku_id"]).where(units > 0).select("file_date", "sku_id", "from_warehouse", "to_warehouse", units.alias("units"))
