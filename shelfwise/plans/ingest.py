"""Landing one day's raw store order files into the date/store order zone.

Every file is classified line by line (or as a whole, for array files) in
one pass; the classified rows are staged once in the shared folder and the
landed records, the quarantine and the per-file report are all derived
from that staged copy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.sinks.tables import stage
from shelfwise.sources.raw_orders import RECORD_SCHEMA, _record_columns, array_files, classify_lines

LANDED_COLUMNS = ["file_id", "line_no", "order_id", "sku_id", "quantity", "order_timestamp"]


class NothingLandedError(RuntimeError):
    """No record of the day's files could be landed."""


def classify_files(files: DataFrame) -> DataFrame:
    """One row per line of a lines file and per element (or whole body) of an array file.

    Columns: file_id, path, store_id, order_date, layout, line_no, kind
    (``record``, ``blank``, ``rejected`` or ``rejected_file``), text (the
    line, or the body of a rejected array file) and the record fields.
    """
    lines = classify_lines(files).select(
        "file_id", "path", "store_id", "order_date", F.lit("lines").alias("layout"), "line_no", "kind",
        F.col("line").alias("text"), *_record_columns("r"),
    )
    arr = array_files(files)
    good = arr.where(F.col("accepted")).select(
        "file_id", "path", "store_id", "order_date", "layout", F.posexplode("elements").alias("pos", "element")
    ).select(
        "file_id", "path", "store_id", "order_date", "layout", (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.lit("record").alias("kind"), F.col("element").alias("text"), F.from_json("element", RECORD_SCHEMA).alias("r"),
    ).select(*[c for c in ["file_id", "path", "store_id", "order_date", "layout", "line_no", "kind", "text"]], *_record_columns("r"))
    bad = arr.where(~F.col("accepted")).select(
        "file_id", "path", "store_id", "order_date", "layout", F.lit(None).cast("bigint").alias("line_no"),
        F.lit("rejected_file").alias("kind"), F.col("body").alias("text"),
        F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("string").alias("sku_id"),
        F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("string").alias("order_timestamp"),
    )
    return lines.unionByName(good).unionByName(bad)


def file_report(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: records landed, lines rejected, whether the whole file failed, bytes."""
    per_file = classified.groupBy("file_id").agg(
        F.count_if(F.col("kind") == "record").alias("records_landed"),
        F.count_if(F.col("kind") == "rejected").alias("records_rejected"),
        F.count_if(F.col("kind") == "rejected_file").alias("_bad_file"),
    )
    return files.select("file_id", "store_id", "order_date", "layout", F.octet_length("body").cast("bigint").alias("bytes")).join(
        per_file, "file_id", "left"
    ).select(
        "file_id",
        "store_id",
        "order_date",
        "layout",
        F.coalesce("records_landed", F.lit(0)).cast("bigint").alias("records_landed"),
        F.coalesce("records_rejected", F.lit(0)).cast("bigint").alias("records_rejected"),
        (F.coalesce("_bad_file", F.lit(0)) > 0).alias("file_rejected"),
        "bytes",
    )


def ingest_store_order_files(files: DataFrame, zone: str, date: str | _dt.date) -> DataFrame:
    """Land the date's files into ``zone/orders/date=D/store_id=S/``; returns the per-file report.

    Rejected lines and files go to ``zone/quarantine/date=D/`` with their
    path and reason.  Both folders of the date are replaced as a whole, so a
    rerun leaves nothing stale.  Fails when no record landed.
    """
    day = files.where(F.col("order_date") == as_date(date))
    classified, staged_path = stage(classify_files(day), "ingest-classified")
    landed = classified.where(F.col("kind") == "record")
    if landed.isEmpty():
        raise NothingLandedError(f"no order record of {date} could be landed")
    (
        landed.select(*LANDED_COLUMNS, "store_id")
        .hint("rebalance", F.col("store_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("store_id")
        .parquet(f"{zone.rstrip('/')}/orders/date={date}")
    )
    (
        classified.where(F.col("kind").isin("rejected", "rejected_file"))
        .select("file_id", "path", "store_id", "line_no", F.col("kind").alias("reason"), "text")
        .write.mode("overwrite")
        .parquet(f"{zone.rstrip('/')}/quarantine/date={date}")
    )
    return file_report(day, classified)


def read_order_zone(spark, zone: str) -> DataFrame:
    """The landed order zone as one table with ``date`` and ``store_id`` from the folders."""
    path = f"{zone.rstrip('/')}/orders"
    return spark.read.option("basePath", path).parquet(path)
