"""Latest known stock per (warehouse, SKU), kept current as snapshot rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import whole_number
from shelfwise.streaming.changelog import batch_writer, fold_batches, latest_per_key, run_until_caught_up, stream_path
from shelfwise.streaming.demand import use_rocksdb_state

STOCK_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["snapshot_date", "warehouse_id", "sku_id", "available_stock", "reserved_stock", "safety_stock"]]
    + [T.StructField("file_date", T.DateType())]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("latest_date", T.DateType()),
        T.StructField("available_stock", T.IntegerType()),
        T.StructField("reserved_stock", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

KEYS = ["warehouse_id", "sku_id"]


def latest_stock(stock: DataFrame) -> DataFrame:
    """Per (warehouse, SKU): values of the greatest file date; ties go to the greatest (available, reserved)."""
    a = whole_number("available_stock")
    r = whole_number("reserved_stock")
    usable = stock.where(F.col("sku_id").isNotNull() & (F.col("sku_id") != "")).select(
        "warehouse_id", "sku_id", "file_date", a.alias("a"), r.alias("r")
    ).where(F.col("a").isNotNull() & F.col("r").isNotNull())
    return usable.groupBy("warehouse_id", "sku_id").agg(F.max(F.struct("file_date", "a", "r")).alias("m")).select(
        "warehouse_id",
        "sku_id",
        F.col("m.file_date").alias("latest_date"),
        F.col("m.a").alias("available_stock"),
        F.col("m.r").alias("reserved_stock"),
    )


def update_latest_stock(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1000, fold_every: int = 100) -> None:
    """Fold every snapshot file that arrived under ``source`` into the latest stock."""
    use_rocksdb_state(spark)
    stream = spark.readStream.schema(STOCK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, source))
    writer = latest_stock(stream).writeStream.outputMode("update").foreachBatch(batch_writer(out))
    run_until_caught_up(writer, checkpoint)
    fold_batches(spark, out, RESULT_SCHEMA, KEYS, fold_every)


def current_stock(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, RESULT_SCHEMA, KEYS)
