"""Checks that a day's ingest landed: the date, every expected store, the master data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.plans.ingest import read_order_zone
from shelfwise.sinks.storage import exists
from shelfwise.tables import MASTER_TABLES, table_path


def verify_ingest(spark: SparkSession, files: DataFrame, zone: str, master_root: str, date: str | _dt.date) -> DataFrame:
    """Rows of (check, subject, ok, records).

    ``date_landed`` needs records for the date; ``store_landed`` is one row
    per store that sent files for the date; ``master_present`` is one row
    per master table.  Counting is one aggregate over the landed zone.
    """
    day = as_date(date)
    expected = files.where(F.col("order_date") == day).select("store_id").distinct()
    if exists(spark, f"{zone.rstrip('/')}/orders/date={date}"):
        landed = read_order_zone(spark, zone).where(F.col("date") == day).groupBy("store_id").agg(
            F.count(F.lit(1)).alias("records")
        )
    else:
        landed = spark.createDataFrame([], "store_id string, records bigint")
    stores = expected.join(landed, "store_id", "full_outer").select(
        F.lit("store_landed").alias("check"),
        "store_id",
        (F.coalesce("records", F.lit(0)) > 0).alias("ok"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    ).withColumnRenamed("store_id", "subject")
    total = landed.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records")).select(
        F.lit("date_landed").alias("check"), F.lit(str(date)).alias("subject"), (F.col("records") > 0).alias("ok"), "records"
    )
    master = spark.createDataFrame(
        [("master_present", name, exists(spark, table_path(master_root, name)), None) for name in MASTER_TABLES],
        "check string, subject string, ok boolean, records bigint",
    )
    return total.unionByName(stores).unionByName(master)
