"""Continuous landing of raw store order files, exactly once across restarts.

The stream carries file rows (file_id, path, order_date, store_id, layout,
body).  Each micro-batch is classified like the one-off ingest job; its
records and its quarantine are written under the batch's own id, so a
replayed batch overwrites its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.ingest import classify_files
from shelfwise.streaming.changelog import run_until_caught_up, stream_path

FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
RECORD_COLUMNS = ["file_id", "line_no", "order_id", "store_id", "order_date", "sku_id", "quantity", "order_timestamp"]


def _land_batch(out: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        classified = classify_files(batch)
        classified.where(F.col("kind") == "record").select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
            f"{out.rstrip('/')}/records/batch_id={batch_id}"
        )
        classified.where(F.col("kind").isin("rejected", "rejected_file")).select(
            "file_id", "path", "store_id", "order_date", "line_no", F.col("kind").alias("reason"), "text"
        ).write.mode("overwrite").parquet(f"{out.rstrip('/')}/quarantine/batch_id={batch_id}")

    return land


def land_order_files(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Land every file row that arrived under ``source`` since the last run."""
    stream = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, source))
    run_until_caught_up(stream.writeStream.foreachBatch(_land_batch(out)), checkpoint)


def landed_records(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out.rstrip('/')}/records"
    schema = T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("sku_id", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("order_timestamp", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(path).select(*RECORD_COLUMNS)
