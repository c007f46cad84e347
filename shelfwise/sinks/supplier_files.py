"""Published purchase orders: one JSON document and one CSV file per supplier and date.

Files live under ``<root>/order_date=D/supplier_id=S/``.  Each date folder
is replaced as a whole (static overwrite, whatever the session's partition
overwrite mode), so a rerun without a supplier removes its files.
Rows are repartitioned by supplier first, so each supplier's lines sit in
one task and each supplier gets exactly one file.

On a file system that is mounted as local disk, the tasks write these files
themselves.  Hadoop's local file system starts a process for every permission
it sets, four per small file, which takes longer than all the rest of a run.
Elsewhere Spark's writers do it; the files hold the same bytes.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import money_text
from shelfwise.operators.summary import supplier_documents
from shelfwise.sinks.storage import local_path, remove_own, write_marker

# Supplier CSV headers (French, as the suppliers receive them) and the
# order-line column each one carries.
CSV_COLUMNS = [
    ("SKU", "sku_id"),
    ("PRODUIT", "product_name"),
    ("DEMANDE", "demand"),
    ("STOCK_DISPONIBLE", "available_stock"),
    ("STOCK_SECURITE", "safety_stock"),
    ("BESOIN_NET", "net_demand"),
    ("QUANTITE_COMMANDEE", "order_quantity"),
    ("TAILLE_PACK", "pack_size"),
    ("PRIX_UNITAIRE", "unit_price"),
    ("TOTAL", "total_price"),
]
CSV_SCHEMA = (
    "SKU string, PRODUIT string, DEMANDE bigint, STOCK_DISPONIBLE bigint, STOCK_SECURITE bigint, "
    "BESOIN_NET bigint, QUANTITE_COMMANDEE bigint, TAILLE_PACK int, PRIX_UNITAIRE string, TOTAL string"
)
# Written and read with the same options, so names with commas, quotes,
# accents, line breaks or edge spaces come back unchanged.  Empty text is
# written quoted ("") and null as nothing; the reader tells them apart by
# using a null marker that never occurs in the files.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Characters that Spark writes as %XX in the name of a partition folder.
ESCAPED = {c: f"%{c:02X}" for c in [*range(1, 32), *b"\"#%'*/:=?\\\x7f{[]^"]}


def _date_dir(root: str, date) -> str:
    return f"{root.rstrip('/')}/order_date={date}"


def _write_local(rows: DataFrame, folder: str, suffix: str, header: str = "") -> None:
    """Make ``folder`` hold one file per supplier with the ``value`` lines of ``rows``, which come supplier by supplier.

    The files are written beside the folder and take its place when all are
    complete.  A repeated task replaces its files by equal ones.
    """
    spark = rows.sparkSession
    new = os.path.join(os.path.dirname(folder), f"_new-{uuid.uuid4().hex}")
    unfinished = os.path.join(new, "_unfinished")
    os.makedirs(unfinished)

    def write(part: Iterator[Row]) -> None:
        for supplier, lines in groupby(part, lambda r: r["supplier_id"]):
            path = os.path.join(unfinished, uuid.uuid4().hex)
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write(header)
                f.writelines(f"{r['value']}\n" for r in lines)
            name = supplier.translate(ESCAPED) if supplier else "__HIVE_DEFAULT_PARTITION__"
            os.makedirs(os.path.join(new, f"supplier_id={name}"), exist_ok=True)
            os.replace(path, os.path.join(new, f"supplier_id={name}", f"part-00000{suffix}"))

    rows.select("supplier_id", "value").foreachPartition(write)
    remove_own(spark, unfinished)
    write_marker(spark, os.path.join(new, "_SUCCESS"))
    if os.path.exists(folder):
        # Overwriting with no rows leaves an empty folder, which the new one can replace.
        nothing = spark.range(0).selectExpr("'' as supplier_id", "'' as value").write.mode("overwrite").partitionBy("supplier_id")
        nothing.options(partitionOverwriteMode="static", **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}).text(folder)
    os.rename(new, folder)


def supplier_csv_rows(lines: DataFrame) -> DataFrame:
    """Order lines as the ten CSV columns, prices as two-decimal text ('' when null)."""
    cols = [F.col("supplier_id")]
    for header, col in CSV_COLUMNS:
        c = F.col(col)
        if header in ("PRIX_UNITAIRE", "TOTAL"):
            c = F.coalesce(money_text(c), F.lit(""))
        cols.append(c.alias(header))
    return lines.select(*cols)


def write_supplier_csv(lines: DataFrame, root: str, date: str | _dt.date) -> None:
    """Write one CSV per supplier for the date, lines sorted by SKU, replacing the date."""
    rows = supplier_csv_rows(lines).repartition("supplier_id").sortWithinPartitions("supplier_id", "SKU")
    headers = [h for h, _ in CSV_COLUMNS]
    local = local_path(lines.sparkSession, _date_dir(root, date))
    if local:
        _write_local(rows.select("supplier_id", F.to_csv(F.struct(*headers), CSV_OPTIONS).alias("value")), local, ".csv", ",".join(headers) + "\n")
        return
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("supplier_id")
        .options(**CSV_OPTIONS)
        .csv(_date_dir(root, date))
    )


def read_supplier_csv(spark: SparkSession, root: str, date: str | _dt.date) -> DataFrame:
    """Read a date's supplier CSV files back; ``supplier_id`` comes from the folder name."""
    path = _date_dir(root, date)
    return (
        spark.read.schema(CSV_SCHEMA + ", supplier_id string")
        .options(**{**CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false", "nullValue": "\u0000"})
        .option("basePath", path)
        .csv(path)
        .select("supplier_id", *[h for h, _ in CSV_COLUMNS])
    )


def write_supplier_json(lines: DataFrame, root: str, date: str | _dt.date, run_ts) -> None:
    """Write one JSON document per supplier for the date, replacing the date."""
    docs = supplier_documents(lines, run_ts)
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    out = docs.select("supplier_id", body.alias("value")).repartition("supplier_id")
    local = local_path(lines.sparkSession, _date_dir(root, date))
    if local:
        _write_local(out, local, ".txt")
        return
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("supplier_id").text(_date_dir(root, date))


def read_supplier_json(spark: SparkSession, root: str, date: str | _dt.date, schema: str) -> DataFrame:
    """Read a date's supplier documents back as rows of ``schema``."""
    path = _date_dir(root, date)
    text = spark.read.option("basePath", path).text(path)
    return text.select(F.from_json("value", schema).alias("d")).select("d.*")
