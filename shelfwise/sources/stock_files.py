"""Raw warehouse stock files: comma-separated text, with or without a safety stock column.

Files are (file_date, warehouse_id, body) rows, whether they come from a table
of uploaded files or from a ``date=D/`` directory tree.  Each file's header is
checked where the file is read, so both forms may lie in one folder and an
unknown header fails the read instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = "snapshot_date,warehouse_id,sku_id,available_stock,reserved_stock"
HEADERS = [HEADER, HEADER + ",safety_stock"]
CELLS = HEADERS[1].split(",")


def _lines(body: Column) -> Column:
    """The file's lines, header first; the end of the last line starts no new one."""
    return F.split(F.regexp_replace(body, r"\A\x{FEFF}|\r?\n\z", ""), r"\r?\n")


def _data_lines(lines: Column) -> Column:
    return F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda line: line != "")


def read_stock_files(files: DataFrame) -> DataFrame:
    """One row per line after the header of each file, cells as written.

    Double quotes around a cell are not part of it, and an empty cell is null.
    ``safety_stock`` is null for files without that column.  A file without
    text fails the read like one with an unknown header.
    """
    header = F.regexp_replace(F.element_at("lines", 1), '"', "")
    wrong = F.raise_error(F.concat(F.lit("unknown stock file header: "), F.coalesce(header, F.lit("none"))))
    checked = F.when(header.isin(HEADERS), _data_lines(F.col("lines"))).otherwise(wrong.cast("array<string>"))
    lines = files.select("file_date", _lines(F.col("body")).alias("lines")).select("file_date", F.explode(checked).alias("line"))
    row = F.from_csv("line", ", ".join(f"{c} string" for c in CELLS), {"escape": '"'})
    return lines.select("file_date", row.alias("r")).select(*[F.nullif(F.col(f"r.{c}"), F.lit("")).alias(c) for c in CELLS], "file_date")


def scan_stock_csv(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse stock files under ``root/date=D/``; ``file_date`` comes from the folder."""
    raw = spark.read.option("basePath", root).text(root, wholetext=True)
    return read_stock_files(raw.select(F.col("date").cast("date").alias("file_date"), F.col("value").alias("body")))


def stock_file_arrivals(files: DataFrame, safety_stock: DataFrame) -> DataFrame:
    """Per file date and expected warehouse: whether its files are missing, empty or loaded.

    Expected are all warehouses that ever sent a file or have a safety level.
    The result is the grid of dates and warehouses, whatever the files' size.
    """
    expected = files.select("warehouse_id").union(safety_stock.select("warehouse_id")).where("warehouse_id is not null").distinct()
    dates = files.select("file_date").where("file_date is not null").distinct()
    sent = files.groupBy("file_date", "warehouse_id").agg(
        F.count("*").alias("files"), F.sum(F.coalesce(F.size(_data_lines(_lines(F.col("body")))), F.lit(0))).alias("data_rows")
    )
    status = F.when(F.col("files") == 0, "MISSING").when(F.col("data_rows") == 0, "EMPTY").otherwise("LOADED")
    return (
        dates.crossJoin(expected)
        .join(sent, ["file_date", "warehouse_id"], "left")
        .fillna(0, ["files", "data_rows"])
        .select("file_date", "warehouse_id", status.alias("status"), "files", "data_rows")
    )
