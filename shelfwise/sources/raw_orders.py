"""Raw store order files: line-delimited JSON or one indented JSON array per file.

Files are handled as (file_id, path, order_date, store_id, layout, body)
rows, whether they come from a table of landed files or straight from a
``date=D/store_id=S/`` directory tree.  Validity is decided by Spark's JSON
parser in the JVM (see ``shelfwise.functions.json``); a file of the wrong
layout is rejected, never read as a null-filled success.  One file is one
task's unit of work; the records it yields are ordinary rows after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import whole_number
from shelfwise.functions.json import is_json_array, is_json_object
from shelfwise.operators.checks import file_lines

# Fields read from each record; every one is read as text and typed after.
RECORD_SCHEMA = "order_id string, sku_id string, quantity string, order_timestamp string"
FILE_COLUMNS = ["file_id", "path", "order_date", "store_id", "layout", "body"]


def _record_columns(record: str) -> list:
    return [
        F.col(f"{record}.order_id").alias("order_id"),
        F.col(f"{record}.sku_id").alias("sku_id"),
        whole_number(F.col(f"{record}.quantity")).alias("quantity"),
        F.col(f"{record}.order_timestamp").alias("order_timestamp"),
    ]


def classify_lines(files: DataFrame) -> DataFrame:
    """Every line of the line-delimited files, with its fate.

    ``kind`` is ``record`` (exactly one JSON object), ``blank`` (only white
    space) or ``rejected`` (anything else).  Record fields are filled for
    records only.
    """
    lines = file_lines(files.where(F.col("layout") == "lines").select("file_id", "path", "order_date", "store_id", "body"))
    kind = (
        F.when(is_json_object(F.col("line")), F.lit("record"))
        .when(F.trim(F.regexp_replace("line", r"[\t\r]", " ")) == "", F.lit("blank"))
        .otherwise(F.lit("rejected"))
    )
    return lines.withColumn("kind", kind).withColumn(
        "r", F.when(F.col("kind") == "record", F.from_json("line", RECORD_SCHEMA))
    )


def read_order_json_lines(files: DataFrame) -> DataFrame:
    """One row per line that is exactly one JSON object; repeated records kept.

    ``store_id`` and ``order_date`` come from the file (its path
    partition), even when the record names another store.
    """
    c = classify_lines(files).where(F.col("kind") == "record")
    return c.select("file_id", "line_no", *_record_columns("r"), "store_id", "order_date")


def array_files(files: DataFrame) -> DataFrame:
    """Array-layout files with their parsed elements, or null when rejected.

    A file is accepted only when its whole body is one JSON array whose
    elements are all objects.
    """
    arr = files.where(F.col("layout") == "array")
    elements = F.from_json("body", "array<string>")
    all_objects = F.forall(elements, is_json_object)
    ok = is_json_array(F.col("body")) & F.coalesce(all_objects, F.lit(False))
    return arr.withColumn("elements", F.when(ok, elements)).withColumn("accepted", ok)


def read_order_json_arrays(files: DataFrame) -> DataFrame:
    """One row per element of each array file that parses whole; other files give nothing."""
    a = array_files(files).where(F.col("accepted"))
    exploded = a.select("file_id", "store_id", "order_date", F.posexplode("elements").alias("pos", "element"))
    return exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("bigint").alias("position"),
        F.from_json("element", RECORD_SCHEMA).alias("r"),
        "store_id",
        "order_date",
    ).select("file_id", "position", *_record_columns("r"), "store_id", "order_date")


def scan_order_files(spark: SparkSession, root: str, layout: str = "auto") -> DataFrame:
    """Raw order files under ``root/date=D/store_id=S/`` as file rows.

    ``layout`` is ``lines``, ``array`` or ``auto`` (decided per file by its
    first non-blank character).  ``file_id`` is a hash of the path, stable
    across runs.  Each file is read whole, as one row.
    """
    raw = (
        spark.read.option("basePath", root)
        .text(root, wholetext=True)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"), "date", "store_id")
    )
    if layout == "auto":
        kind = F.when(F.regexp_replace("body", r"^[ \t\r\n]+", "").startswith("["), F.lit("array")).otherwise(F.lit("lines"))
    else:
        kind = F.lit(layout)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("date").cast("date").alias("order_date"),
        F.col("store_id").cast("string").alias("store_id"),
        kind.alias("layout"),
        "body",
    )


def scan_orders_json(spark: SparkSession, root: str) -> DataFrame:
    """Order records from line-delimited files of a raw zone."""
    return read_order_json_lines(scan_order_files(spark, root, "lines"))


def scan_orders_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Order records from array-layout files of a raw zone."""
    return read_order_json_arrays(scan_order_files(spark, root, "array"))
