"""Intermediate tables and row helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the stored rows, so a lost executor costs a reread
    and never a recomputation, and values such as generated row numbers stay
    what they were.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_size(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def id_fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, group: str, size: int, by: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Up to ``size`` rows of each value of ``group``, chosen by a hash of the columns ``by``.

    About three times as many rows as needed pass a hash threshold where they
    are read, so what is ranked does not grow with the table.
    """
    draw = F.pmod(F.xxhash64(*by), F.lit(1 << 30))
    counts = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    likely = rows.withColumn("draw", draw).join(F.broadcast(counts), group).where(F.col("draw") / (1 << 30) * F.col("group_rows") < 3 * size)
    rank = F.expr(f"row_number() over (partition by {group} order by draw, doc_id)")
    return likely.withColumn("place", rank).where(F.col("place") <= size).drop("draw", "group_rows")
