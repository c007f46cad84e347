"""Running demand per (order date, SKU), maintained as order lines stream in.

No watermark is set on purpose: a date keeps absorbing late lines whenever
they arrive, so state holds one small row per (date, SKU) ever seen.  The
state store provider is RocksDB when the session does not name one, which
keeps that state off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.streaming.changelog import batch_writer, fold_batches, latest_per_key, run_until_caught_up, stream_path

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("total_demand", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
KEYS = ["order_date", "sku_id"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def running_demand(orders: DataFrame) -> DataFrame:
    """Demand per (order_date, SKU) over a stream of order lines."""
    return (
        orders.where(F.col("sku_id").isNotNull() & (F.col("sku_id") != ""))
        .groupBy("order_date", "sku_id")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("total_demand"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def update_running_demand(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1000, fold_every: int = 100) -> None:
    """Fold every order file that arrived under ``source`` into the running demand."""
    use_rocksdb_state(spark)
    stream = spark.readStream.schema(ORDER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, source))
    writer = running_demand(stream).writeStream.outputMode("update").foreachBatch(batch_writer(out))
    run_until_caught_up(writer, checkpoint)
    fold_batches(spark, out, RESULT_SCHEMA, KEYS, fold_every)


def current_demand(spark: SparkSession, out: str) -> DataFrame:
    """The running demand as it stands: positive totals only."""
    return latest_per_key(spark, out, RESULT_SCHEMA, KEYS).where(F.col("total_demand") > 0)
