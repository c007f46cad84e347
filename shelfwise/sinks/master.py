"""Loading typed master rows into storage.

Incoming rows may lack columns the stored form has: ``created_at`` defaults
to the run time and ``is_primary`` to false, as the master schema declares.
Every column is cast to its stored type.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import as_timestamp

STORED_FORMS = {
    "products": [
        ("sku_id", T.StringType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("unit_price", T.DecimalType(10, 2)), ("pack_size", T.IntegerType()), ("min_order_quantity", T.IntegerType()),
        ("created_at", T.TimestampNTZType()),
    ],
    "suppliers": [("supplier_id", T.StringType()), ("supplier_name", T.StringType()), ("created_at", T.TimestampNTZType())],
    "product_supplier": [
        ("link_id", T.LongType()), ("sku_id", T.StringType()), ("supplier_id", T.StringType()),
        ("lead_time_days", T.IntegerType()), ("is_primary", T.BooleanType()),
    ],
    "safety_stock": [
        ("safety_id", T.LongType()), ("sku_id", T.StringType()), ("warehouse_id", T.StringType()),
        ("safety_stock_level", T.IntegerType()), ("created_at", T.TimestampNTZType()),
    ],
}


def typed_master(df: DataFrame, table: str, run_ts: str | _dt.datetime) -> DataFrame:
    """Rows in the table's stored form, with the declared defaults applied."""
    cols = []
    for name, dtype in STORED_FORMS[table]:
        c = F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
        if name == "created_at":
            c = F.coalesce(c, as_timestamp(run_ts))
        elif name == "is_primary":
            c = F.coalesce(c, F.lit(False))
        elif name in ("link_id", "safety_id") and name not in df.columns:
            c = F.xxhash64(*[F.col(k) for k in ("sku_id", "supplier_id" if table == "product_supplier" else "warehouse_id")])
        cols.append(c.alias(name))
    return df.select(*cols)


def load_master(df: DataFrame, table: str, run_ts, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the typed rows to ``path`` and return them as stored.

    The default refuses to write over an existing table; pass
    ``mode="overwrite"`` to replace one on purpose.
    """
    typed_master(df, table, run_ts).write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
