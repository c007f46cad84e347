"""Raw order, stock and master files as tables that SQL can name, read from their text.

The text of a zone's files is an external table whose partitions follow the
folders; ``orders_raw`` and ``stock_raw`` are views that parse it with the same
rules as the readers in ``shelfwise.sources``.  No converted copy is kept, so
a new file is seen once its partition is synced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.json import QUOTED_STRING
from shelfwise.plans.catalog import external_table, sync_partitions, use_schema, whole_number_sql
from shelfwise.sources.csv_files import MASTER_SCHEMAS, READ_OPTIONS
from shelfwise.sources.raw_orders import RECORD_SCHEMA
from shelfwise.sources.stock_files import CELLS, HEADERS
from shelfwise.tables import MASTER_TABLES

PARTITIONS = {"orders_raw": ["order_date", "store_id"], "stock_raw": ["file_date"]}


def _json_sql(text: str, first: str) -> str:
    """Whether ``text`` is exactly one JSON value that starts with ``first``."""
    return rf"""coalesce(ltrim(' \t\n\r', {text}) like '{first}%'
        and json_array_length(concat('[', {text}, ',0]')) = 2 and json_array_length(concat('[0,', {text}, ']')) = 2
        and not regexp_replace({text}, r'{QUOTED_STRING}', '') rlike r'[\x22\x27]', false)"""


ORDERS_SQL = rf"""
with files as (
    select value, date, store_id, ltrim(' \t\n\r', value) like '[%' as is_array from {{files}}
), records as (
    select date, store_id, explode(case
        when not is_array then split(value, '\n')
        when {_json_sql('value', '[')} and forall(from_json(value, 'array<string>'), e -> {_json_sql('e', '{{')})
        then from_json(value, 'array<string>') end) as record
    from files
)
select r.order_id, r.sku_id, {whole_number_sql('r.quantity')} as quantity, r.order_timestamp, store_id, date as order_date
from (select date, store_id, from_json(record, '{RECORD_SCHEMA}') as r from records where {_json_sql('record', '{{')})
"""

STOCK_SQL = rf"""
with files as (
    select date, split(regexp_replace(value, r'\A\x{{{{FEFF}}}}|\r?\n\z', ''), r'\r?\n') as lines from {{files}}
), cells as (
    select date, explode(case
        when replace(lines[0], '"', '') in ({', '.join(f"'{h}'" for h in HEADERS)}) then slice(lines, 2, size(lines))
        else cast(raise_error(concat('unknown stock file header: ', lines[0])) as array<string>) end) as line
    from files
)
select {', '.join(f"nullif(r.{c}, '') as {c}" for c in CELLS)}, date as file_date
from (select date, from_csv(line, '{', '.join(f'{c} string' for c in CELLS)}', map('escape', '"')) as r from cells where line <> '')
"""


def register_raw_files(
    spark: SparkSession, schema: str, orders_zone: str, stock_zone: str, master_root: str, master_schemas: dict[str, str] | None = None
) -> str:
    """Register the six names over raw files and sync partitions; returns the schema used.

    Order files lie under ``date=D/store_id=S/`` and stock files under
    ``date=D/``; ``master_root`` holds one folder of CSV files with a header per
    master table.  Registering again changes nothing but the partitions.
    """
    s = use_schema(spark, schema)
    zones = [("orders_raw", orders_zone, "date DATE, store_id STRING", "date, store_id", ORDERS_SQL), ("stock_raw", stock_zone, "date DATE", "date", STOCK_SQL)]
    for name, zone, columns, partitions, sql in zones:
        files = f"`{s}`.{name}_files"
        external_table(spark, files, f"(value STRING, {columns}) USING text OPTIONS (wholetext 'true') PARTITIONED BY ({partitions})", zone)
        sync_partitions(spark, files)
        spark.sql(f"CREATE OR REPLACE VIEW `{s}`.{name} AS {sql.format(files=files)}")
    options = ", ".join(f"{k} '{v}'" for k, v in READ_OPTIONS.items())
    for name in MASTER_TABLES:
        columns = (master_schemas or MASTER_SCHEMAS)[name]
        external_table(spark, f"`{s}`.{name}", f"({columns}) USING csv OPTIONS ({options})", f"{master_root.rstrip('/')}/{name}")
    return s


def raw_file_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Rows, distinct SKUs and distinct partitions that a query through each name sees."""
    out = None
    for name in [*PARTITIONS, *MASTER_TABLES]:
        table = spark.table(f"`{schema}`.{name}")
        parts = PARTITIONS.get(name, [])
        skus = ["sku_id"] if "sku_id" in table.columns else []
        # One row per partition and SKU is left before anything is counted as distinct.
        row = table.groupBy(*parts, *skus).agg(F.count("*").alias("n")).agg(
            F.lit(name).alias("name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            (F.count_distinct("sku_id") if skus else F.lit(None).cast("bigint")).alias("skus"),
            (F.count_distinct(F.struct(*parts)) if parts else F.lit(None).cast("bigint")).alias("partitions"),
        )
        out = row if out is None else out.unionByName(row)
    return out
