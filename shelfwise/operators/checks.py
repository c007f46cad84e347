"""Data checks: each returns a DataFrame of findings over a whole dataset."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import as_date, is_json_value
from shelfwise.operators.stock import STOCK_TEXT_COLUMNS

# Column length limits declared by the master schema (characters).
LENGTH_LIMITS = {
    "products": {"sku_id": 50, "product_name": 255, "category": 100},
    "suppliers": {"supplier_id": 20, "supplier_name": 255},
    "product_supplier": {"sku_id": 50, "supplier_id": 20},
    "safety_stock": {"sku_id": 50, "warehouse_id": 20},
}

# Stored forms of the result tables: (column, type family) in order, and the key.
# Type families: whole numbers may be stored as int or long, timestamps with or
# without a zone.
RESULT_TABLES = {
    "supplier_orders": (
        [("order_date", "date"), ("supplier_id", "string"), ("order_id", "string"), ("sku_id", "string"),
         ("quantity", "whole"), ("status", "string"), ("generated_at", "timestamp")],
        ["order_date", "supplier_id", "sku_id"],
    ),
    "demand_calculations": (
        [("calculation_date", "date"), ("sku_id", "string"), ("total_demand", "whole"), ("available_stock", "whole"),
         ("net_demand", "whole"), ("final_order_quantity", "whole"), ("calculated_at", "timestamp")],
        ["calculation_date", "sku_id"],
    ),
}
TYPE_FAMILIES = {
    "date": {"date"},
    "string": {"string"},
    "whole": {"int", "bigint"},
    "timestamp": {"timestamp", "timestamp_ntz"},
}


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file body: the file's other columns, line_no and line.

    Lines are the pieces between newline characters; the empty piece after a
    final newline is not a line.  The split runs in the task that holds the
    file, and the exploded lines flow on as ordinary rows.
    """
    body = F.regexp_replace(F.col("body"), r"\n\z", "")
    pieces = F.when(F.col("body") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    others = [c for c in files.columns if c != "body"]
    return files.select(*others, F.posexplode(pieces).alias("pos", "line")).select(
        *others, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def validate_json_lines(files: DataFrame) -> DataFrame:
    """Per line-delimited file: its line count and first invalid line (1-based)."""
    lines_files = files.where(F.col("layout") == "lines").select("file_id", "path", "body")
    checked = file_lines(lines_files).withColumn("ok", is_json_value(F.col("line")))
    per_file = checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first_bad_line"),
    )
    return (
        lines_files.select("file_id", "path")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "path",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.col("first_bad_line").cast("bigint").alias("first_bad_line"),
            F.col("first_bad_line").isNull().alias("clean"),
        )
    )


def raw_zone_inventory(files: DataFrame) -> DataFrame:
    """Files and UTF-8 bytes per (date, store) directory of the raw order zone."""
    return files.groupBy("order_date", "store_id").agg(
        F.lit(1).cast("bigint").alias("directories"),
        F.count(F.lit(1)).alias("files"),
        F.sum(F.octet_length("body").cast("bigint")).alias("bytes"),
    )


def raw_zone_files(spark, root: str) -> DataFrame:
    """The same inventory straight from a ``date=D/store_id=S/`` folder tree.

    Only file listings and sizes are read (the ``binaryFile`` source with the
    content column pruned), never the bodies.
    """
    listing = (
        spark.read.format("binaryFile").option("basePath", root).load(root).select("path", "length", "date", "store_id")
    )
    return listing.groupBy(F.col("date").cast("date").alias("order_date"), F.col("store_id").cast("string").alias("store_id")).agg(
        F.lit(1).cast("bigint").alias("directories"),
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def _dups(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    value = F.concat_ws("|", *[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
    keyed = df.where(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
    return (
        keyed.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("column_name"),
            F.lit(rule).alias("rule"),
            value.alias("value"),
            "occurrences",
        )
    )


def _broken_values(df: DataFrame, table: str, key: str | None, limits: dict[str, int]) -> DataFrame:
    """Null keys and texts beyond their length limit, all found in one scan of the table."""
    def broken(column: str, rule: str, wrong) -> F.Column:
        return F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(column).alias("value")))

    found = [broken(c, "LENGTH", F.char_length(c) > limit) for c, limit in limits.items()]
    if key:
        found.append(broken(key, "PK_NULL", F.col(key).isNull()))
    rows = df.select(F.explode(F.array_compact(F.array(*found))).alias("found")).groupBy("found").agg(F.count(F.lit(1)).alias("occurrences"))
    return rows.select(F.lit(table).alias("table_name"), "found.*", "occurrences")


def _missing_refs(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(col)).distinct()
    return (
        child.where(F.col(col).isNotNull())
        .join(keys, col, "left_anti")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.lit("FK_MISSING").alias("rule"),
            F.col(col).alias("value"),
            "occurrences",
        )
    )


def master_constraint_violations(
    products: DataFrame, suppliers: DataFrame, links: DataFrame, safety_stock: DataFrame
) -> DataFrame:
    """Primary-key, unique, foreign-key and length violations of the master data."""
    parts = [
        _dups(products, "products", ["sku_id"], "PK_DUPLICATE"),
        _dups(suppliers, "suppliers", ["supplier_id"], "PK_DUPLICATE"),
        _dups(links, "product_supplier", ["sku_id", "supplier_id"], "UNIQUE_DUPLICATE"),
        _dups(safety_stock, "safety_stock", ["sku_id", "warehouse_id"], "UNIQUE_DUPLICATE"),
        _missing_refs(links, "product_supplier", "sku_id", products, "sku_id"),
        _missing_refs(links, "product_supplier", "supplier_id", suppliers, "supplier_id"),
        _missing_refs(safety_stock, "safety_stock", "sku_id", products, "sku_id"),
    ]
    tables = {"products": products, "suppliers": suppliers, "product_supplier": links, "safety_stock": safety_stock}
    keys = {"products": "sku_id", "suppliers": "supplier_id"}
    parts += [_broken_values(df, table, keys.get(table), LENGTH_LIMITS.get(table, {})) for table, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def misaligned_stock_rows(stock: DataFrame, date: str | _dt.date) -> DataFrame:
    """Rows of a file date whose reserved-stock cell holds a SKU id (columns shifted)."""
    return stock.where((F.col("file_date") == as_date(date)) & F.col("reserved_stock").startswith("SKU")).select(
        *STOCK_TEXT_COLUMNS, "file_date"
    )


def result_store_health(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per result table: present, expected structure, row count and key integrity.

    ``tables`` maps each result table name to its DataFrame, or None when it
    is absent.  Integer and long columns are both accepted.  Keys are checked
    only where the key columns exist; a table without them has no sound key.
    """
    parts = []
    for name, (columns, key) in RESULT_TABLES.items():
        df = tables.get(name)
        actual = [] if df is None else [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        structure = len(actual) == len(columns) and all(
            name == want and dtype in TYPE_FAMILIES[family] for (name, dtype), (want, family) in zip(actual, columns)
        )
        counts = F.count(F.lit(1)).alias("row_count")
        if df is None:
            checked = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"), F.lit(False).alias("key_ok"))
        elif set(key) <= set(df.columns):
            nulls = F.count_if(F.greatest(*[F.col(k).isNull() for k in key]))
            checked = df.agg(counts, ((nulls == 0) & (F.count_distinct(F.struct(*key)) == F.count(F.lit(1)))).alias("key_ok"))
        else:
            checked = df.agg(counts).withColumn("key_ok", F.lit(False))
        parts.append(
            checked.select(F.lit(name).alias("table_name"), F.lit(df is not None).alias("exists"), F.lit(structure).alias("structure_ok"), "row_count", "key_ok")
        )
    return functools.reduce(DataFrame.unionByName, parts)
