"""Distinct SKUs and orders of any range of dates, from one stored summary per date.

A summary holds two HyperLogLog sketches, which can be merged without counting
anything twice.  Merging sketches that overlap does no harm either, so every
range is made of two stretches whose lengths are powers of two, and those are
prepared once for all ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sinks.storage import exists
from shelfwise.sinks.tables import stage

# 2^14 registers: a standard error of about 0.8%.
REGISTERS = 14
SKETCHES = ["skus", "orders"]
SCHEMA = "lines long, skus binary, orders binary, order_date date"


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(store) if exists(spark, store) else spark.createDataFrame([], SCHEMA)


def summarise_new_dates(orders: DataFrame, store: str) -> None:
    """Add a summary for every date that ``store`` does not have; only lines of those dates are summed up."""
    done = read_summaries(orders.sparkSession, store).select("order_date")
    skus, ids = (F.hll_sketch_agg(F.when(F.col(c) != "", F.col(c)), REGISTERS) for c in ("sku_id", "order_id"))
    new = orders.join(F.broadcast(done), "order_date", "left_anti")
    new.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), skus.alias("skus"), ids.alias("orders")).write.mode("append").partitionBy("order_date").parquet(store)


def distinct_by_date_range(summaries: DataFrame) -> DataFrame:
    """Lines, and estimates of distinct SKUs and orders, for every first and last date that have a summary."""
    dated = summaries.selectExpr("*", "int(row_number() over (order by order_date)) as place", "sum(lines) over (order by order_date) as lines_so_far")
    dates, _ = stage(dated, "dates")
    stretches = level = dates.select("place", F.lit(0).alias("level"), *SKETCHES)
    days, size = dates.count(), 1
    while 2 * size <= days:
        following = level.select((F.col("place") - size).alias("place"), *[F.col(c).alias(f"next_{c}") for c in SKETCHES])
        level, _ = stage(level.join(following, "place").select("place", (F.col("level") + 1).alias("level"), *[F.hll_union(c, f"next_{c}").alias(c) for c in SKETCHES]), "stretches")
        stretches, size = stretches.union(level), 2 * size
    first = dates.select(F.col("order_date").alias("first_date"), F.col("place").alias("begin"), (F.col("lines_so_far") - F.col("lines")).alias("before"))
    last = dates.select(F.col("order_date").alias("last_date"), F.col("place").alias("end"), "lines_so_far")
    # Spark may work this out for pairs in the wrong order too, before it drops them.
    length = F.greatest(F.col("end") - F.col("begin") + 1, F.lit(1))
    ranges = first.join(last, F.col("begin") <= F.col("end")).withColumn("level", F.floor(F.log2(length + 0.5)).cast("int"))
    ranges = ranges.withColumn("second", F.expr("end + 1 - shiftleft(1, level)"))
    for side, place in (("a", "begin"), ("b", "second")):
        part = stretches.select(F.col("place").alias(place), "level", *[F.col(c).alias(f"{c}_{side}") for c in SKETCHES])
        ranges = ranges.join(part, [place, "level"])
    estimates = [F.hll_sketch_estimate(F.hll_union(f"{c}_a", f"{c}_b")).alias(c) for c in SKETCHES]
    return ranges.select("first_date", "last_date", (F.col("lines_so_far") - F.col("before")).alias("lines"), *estimates)
