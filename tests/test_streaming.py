"""Streams fed file by file, stopped and restarted, against the one-off result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.operators.demand import daily_demand_all_dates
from shelfwise.streaming import demand as sdemand
from shelfwise.streaming import ingest as singest
from shelfwise.streaming import stock as sstock
from shelfwise.streaming.changelog import batch_writer
from tests.fixtures import SCHEMAS

D1, D2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)


def _drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_running_demand_survives_restarts(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    schema = SCHEMAS["store_orders"]
    batches = [
        [("O1", "S1", "SKU1", 5, "t", D2), ("O2", "S1", "SKU2", 2, "t", D2)],
        [("O3", "S1", "SKU1", 5, "t", D2), ("O4", "S1", "", 9, "t", D2), ("O5", "S1", "SKU2", -2, "t", D2)],
        [("O6", "S1", "SKU1", 1, "t", D1), ("O3", "S1", "SKU1", 5, "t", D2)],  # a late line and a repeat
    ]
    everything = []
    for i, rows in enumerate(batches):
        _drop(spark, src, f"part-{i}", rows, schema)
        everything += rows
        sdemand.update_running_demand(spark, src + "/*", out, ck)  # each call is a restart
    got = sorted(sdemand.current_demand(spark, out).select("order_date", "sku_id", "total_demand", "order_count").collect())
    want = sorted(daily_demand_all_dates(spark.createDataFrame(everything, schema)).collect())
    assert got == want
    # a restart with nothing new changes nothing
    sdemand.update_running_demand(spark, src + "/*", out, ck)
    assert sorted(sdemand.current_demand(spark, out).select("order_date", "sku_id", "total_demand", "order_count").collect()) == want


def test_folded_batches_give_the_same_result(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    schema = SCHEMAS["store_orders"]
    everything = []
    for i in range(6):
        rows = [(f"O{i}", "S1", f"SKU{i % 2}", i + 1, "t", D2), (f"P{i}", "S1", f"ONCE{i}", 1, "t", D1)]
        _drop(spark, src, f"part-{i}", rows, schema)
        everything += rows
        sdemand.update_running_demand(spark, src + "/*", out, ck, fold_every=2)
    folds = sorted(os.listdir(os.path.join(out, "_folded")))
    assert "upto=5" not in folds and len([f for f in folds if f.startswith("upto=")]) == 2
    # a fold that stopped half way has no success mark and is not read
    os.makedirs(os.path.join(out, "_folded", "upto=4"), exist_ok=True)
    # the newest batch is written again, as after a crash before its commit
    newest = spark.read.parquet(os.path.join(out, "batch_id=5")).collect()
    batch_writer(out)(spark.createDataFrame(newest), 5)
    got = sorted(sdemand.current_demand(spark, out).select("order_date", "sku_id", "total_demand", "order_count").collect())
    assert got == sorted(daily_demand_all_dates(spark.createDataFrame(everything, schema)).collect())


def test_latest_stock_keeps_greatest_date(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    schema = SCHEMAS["stock_snapshots"]
    _drop(spark, src, "a", [("x", "WH00", "SKU1", "5", "1", None, D2), ("x", "WH00", "SKU1", "9", "1", None, D2)], schema)
    sstock.update_latest_stock(spark, src + "/*", out, ck)
    _drop(spark, src, "b", [("x", "WH00", "SKU1", "7", "0", None, D1), ("x", "WH00", "SKU2", "bad", "0", None, D2)], schema)
    sstock.update_latest_stock(spark, src + "/*", out, ck)
    rows = sstock.current_stock(spark, out).collect()
    assert [(r["sku_id"], r["latest_date"], r["available_stock"]) for r in rows] == [("SKU1", D2, 9)]


def test_order_landing_exactly_once(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    schema = SCHEMAS["landing_files"]
    # made-up raw files for the test
    f1 = (1, "p1", D2, "ST1", "lines", '{"order_id": "A", "sku_id": "SKU1", "quantity": 1}\n{"bad": \n')
    f2 = (2, "p2", D2, "ST2", "array", '[{"order_id": "B", "quantity": "2"}, {"order_id": "C"}]')
    _drop(spark, src, "a", [f1], schema)
    singest.land_order_files(spark, src + "/*", out, ck)
    _drop(spark, src, "b", [f2], schema)
    singest.land_order_files(spark, src + "/*", out, ck)
    singest.land_order_files(spark, src + "/*", out, ck)
    got = sorted((r["file_id"], r["line_no"], r["order_id"], r["quantity"]) for r in singest.landed_records(spark, out).collect())
    assert got == [(1, 1, "A", 1), (2, 1, "B", 2), (2, 2, "C", None)]
    assert spark.read.parquet(os.path.join(out, "quarantine")).where(F.col("reason") == "rejected").count() == 1
