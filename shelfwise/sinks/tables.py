"""Date-partitioned result tables: replace one date, or merge rows by key.

A table is Parquet partitioned by its date column (``<path>/<col>=D/``).
Changing date D rewrites that one partition and leaves every other date
untouched.  The partition is replaced when its new files are complete.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions import as_date
from shelfwise.session import new_work_dir
from shelfwise.sinks.storage import exists, file_names, remove_own


def partition_path(path: str, date_col: str, date) -> str:
    return f"{path.rstrip('/')}/{date_col}={date}"


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A date-partitioned table with its full schema (partition column included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def seed(df: DataFrame, path: str, date_col: str) -> bool:
    """Write ``df`` as a new partitioned table unless the table exists already.

    Rows are gathered by date, and a large date is split over several tasks.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    df.hint("rebalance", F.col(date_col)).write.partitionBy(date_col).mode("errorifexists").parquet(path)
    return True


def stage(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh folder of the shared area and read it back.

    This cuts the lineage (a lost executor re-reads the staged files instead
    of recomputing the plan) and lets several sinks reuse one result.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def replace_date(rows: DataFrame, path: str, date_col: str, date: str | _dt.date) -> None:
    """Make partition ``date`` hold exactly ``rows`` (which must all be of that date).

    The new files are written beside the table and take the partition's place
    when all are complete, so a run that stops half way leaves the old rows
    and ``rows`` may be read from the partition itself.  Without any row the
    partition becomes empty, so stale rows of an earlier run never survive.
    """
    spark = rows.sparkSession
    folder = partition_path(path, date_col, date)
    before = file_names(spark, folder)
    dated = rows.withColumn(date_col, as_date(date))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)
    if file_names(spark, folder) == before:
        rows.drop(date_col).where("false").write.mode("overwrite").parquet(folder)


def merge_date(
    new_rows: DataFrame,
    path: str,
    date_col: str,
    date: str | _dt.date,
    keys: list[str],
    schema: StructType,
) -> None:
    """Upsert ``new_rows`` of one date into the table by ``keys``.

    A stored row whose key matches a new row is replaced by it; other stored
    rows stay as they are; new keys are added.  Only partition ``date`` is
    read and rewritten, and applying the same merge twice changes nothing.
    """
    spark = new_rows.sparkSession
    day = F.lit(str(date)).cast("date")
    old = read_partitioned(spark, path, schema).where(F.col(date_col) == day) if exists(spark, path) else None
    new, new_path = stage(new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), "merge-rows")
    merged = new if old is None else old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    replace_date(merged, path, date_col, date)
    remove_own(spark, new_path)
