"""Rewrites a raw order zone of many small store files into few larger files per date.

The zone lies in folders date=D/store=S with one JSON object per line.  A new
folder is written beside it and compared with the old files; only then does a
marker make it the date's data.  Readers follow the markers, so a date can be
read whole at any time, whether or not a job stopped half way.  The old files
are left to their owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sinks.storage import exists, file_names, read_marker, write_marker

RECORD = "order_id string, store_id string, sku_id string, quantity int, order_timestamp string"
COLUMNS = ["order_id", "store_id", "sku_id", "quantity", "order_timestamp", "order_date"]
TARGET_BYTES = 128 << 20


class RowsDifferError(RuntimeError):
    """A rewritten date does not hold the rows of its old files."""


def _read(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    """The records of some date folders, with the date of the folder and the file they are in."""
    rows = spark.read.schema(f"{RECORD}, date date").option("basePath", base).json(paths)
    return rows.withColumn("order_date", F.col("date")).select(*COLUMNS, F.input_file_name().alias("file"))


def _rewritten(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder that holds each rewritten date."""
    markers = f"{target}/dates"
    return {name: read_marker(spark, f"{markers}/{name}").strip() for name in sorted(file_names(spark, markers))} if exists(spark, markers) else {}


def read_zone(spark: SparkSession, zone: str, target: str) -> DataFrame:
    """Every record of the zone, from rewritten files where a date has them."""
    done = _rewritten(spark, target)
    groups: dict[str, list[str]] = {}
    for name in sorted(n for n in file_names(spark, zone) if n.startswith("date=")):
        base = done.get(name, zone)
        groups.setdefault(base, []).append(f"{base}/{name}")
    parts = [_read(spark, base, paths) for base, paths in groups.items()]
    out = parts[0] if parts else spark.createDataFrame([], f"{RECORD}, order_date date, file string")
    for part in parts[1:]:
        out = out.union(part)
    return out


def _fingerprints(rows: DataFrame) -> dict:
    """Per date the number of rows and a sum over hashes of whole rows, which does not depend on their order."""
    whole = F.xxhash64(F.to_json(F.struct(*COLUMNS), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    return {r[0]: (r[1], r[2]) for r in rows.groupBy("order_date").agg(F.count(F.lit(1)), F.sum(whole)).collect()}


def compact_zone(spark: SparkSession, zone: str, target: str, file_bytes: int = TARGET_BYTES) -> list[str]:
    """Rewrite every date that ``target`` does not have yet; returns the dates' folder names.

    A date gets as many files as its size asks for, never more than it has
    stores.  Lines are dealt by a hash of order id and time, so a large store
    does not make a large file.
    """
    todo = sorted(n for n in file_names(spark, zone) if n.startswith("date=") and n not in _rewritten(spark, target))
    if not todo:
        return []
    old = _read(spark, zone, [f"{zone}/{name}" for name in todo])
    size = F.sum(F.length(F.to_json(F.struct(*COLUMNS)))) / file_bytes
    files = old.groupBy("order_date").agg(F.least(F.ceil(size), F.count_distinct("store_id")).cast("int").alias("files"))
    dealt = old.join(F.broadcast(files), "order_date").withColumn("deal", F.pmod(F.xxhash64("order_id", "order_timestamp"), F.greatest("files", F.lit(1))))
    out = f"{target}/run-{uuid.uuid4().hex}"
    records = [c for c in COLUMNS if c != "order_date"]
    dealt.repartition("order_date", "deal").select(F.col("order_date").alias("date"), *records).write.partitionBy("date").json(out, compression="gzip")
    before, after = _fingerprints(old), _fingerprints(_read(spark, out, [f"{out}/{name}" for name in todo if name in file_names(spark, out)]))
    if before != after:
        raise RowsDifferError(f"the files in {out} differ from those in {zone}; no date was replaced")
    for name in todo:
        write_marker(spark, f"{target}/dates/{name}", out)
    return todo


def zone_report(rows: DataFrame) -> DataFrame:
    """Per date: lines, distinct stores, orders and SKUs, units, and the number of data files."""
    distinct = [F.count_distinct(c).alias(name) for c, name in (("store_id", "stores"), ("order_id", "orders"), ("sku_id", "skus"), ("file", "files"))]
    counts = rows.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), *distinct, F.sum(F.col("quantity").cast("bigint")).alias("units"))
    return counts.select("order_date", "lines", "stores", "orders", "skus", "units", "files")
