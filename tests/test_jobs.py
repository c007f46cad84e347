"""The daily run, rerun, backfill, upserts and supplier files on a tiny made-up folder."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import outlook
from shelfwise.plans import daily, ingest, raw_day
from shelfwise.session import new_work_dir
from shelfwise.sinks import supplier_files
from shelfwise.sinks.tables import replace_date
from shelfwise.tables import Tables
from tests.fixtures import base_rows, write_tables

D = "2025-12-02"
TS = "2025-12-02 06:00:00"


@pytest.fixture()
def folder(spark, scratch_dir):
    return write_tables(spark, os.path.join(scratch_dir, "tables"))


def _store(spark, t):
    store = daily.ResultStore(spark, new_work_dir(spark, "test-store"))
    store.seed_history(t.placed_orders, t.demand_history)
    return store


def test_daily_run_outputs(spark, folder):
    t = Tables(spark, folder)
    store = _store(spark, t)
    lines = {r["sku_id"]: r for r in daily.run_daily(t, store, D, TS).collect()}
    # SKU1: demand 60, stock 30 - 5, safety from master 10 -> net 45 -> packs of 6 -> 48
    assert lines["SKU1"]["net_demand"] == 45 and lines["SKU1"]["order_quantity"] == 48
    # SKU2 has an unusable stock row: defaults 50/0/10, demand 3 -> no order
    assert "SKU2" not in lines
    # SKU3: the snapshot's own date text is ignored, file date counts; greatest primary supplier
    assert lines["SKU3"]["supplier_id"] == "SUP3"
    assert "SKU4" not in lines  # no primary supplier
    stored = store.supplier_orders().where(F.col("order_date") == D).collect()
    assert {r["sku_id"] for r in stored} == set(lines)  # replaced: the SENT row and SKU9 are gone
    assert store.supplier_orders().where("order_date = '2025-12-01'").count() == 1  # other dates untouched
    audit = {r["sku_id"]: r for r in store.demand_calculations().where(F.col("calculation_date") == D).collect()}
    assert set(audit) == {"SKU1", "SKU2", "SKU3", "SKU4"} and audit["SKU4"]["final_order_quantity"] == 0
    exc = {(r["sku_id"], r["exception_type"]) for r in spark.read.parquet(store.path("exceptions")).collect()}
    assert ("SKU4", "NO_PRIMARY_SUPPLIER") in exc and ("SKU3", "MULTIPLE_PRIMARY_SUPPLIERS") in exc
    assert ("SKU2", "STOCK_DEFAULTED") in exc


def test_rerun_is_idempotent_and_drops_stale_suppliers(spark, folder, scratch_dir):
    t = Tables(spark, folder)
    store = _store(spark, t)
    daily.run_daily(t, store, D, TS)
    first = sorted(store.supplier_orders().collect())
    daily.run_daily(t, store, D, TS)
    assert sorted(store.supplier_orders().collect()) == first
    # a smaller rerun: SKU3 no longer demanded, so its supplier's files must go
    rows = base_rows()
    rows["store_orders"] = [r for r in rows["store_orders"] if r[2] != "SKU3"]
    smaller = Tables(spark, write_tables(spark, os.path.join(scratch_dir, "smaller"), rows))
    daily.run_daily(smaller, store, D, TS)
    suppliers = {r["supplier_id"] for r in supplier_files.read_supplier_csv(spark, store.path("supplier_csv"), D).collect()}
    assert suppliers == {"SUP1"}
    assert {r["sku_id"] for r in store.supplier_orders().where(F.col("order_date") == D).collect()} == {"SKU1"}


def test_supplier_csv_round_trip(spark, folder):
    t = Tables(spark, folder)
    store = _store(spark, t)
    daily.run_daily(t, store, D, TS)
    back = {r["SKU"]: r for r in supplier_files.read_supplier_csv(spark, store.path("supplier_csv"), D).collect()}
    assert back["SKU1"]["PRODUIT"] == 'Crème "fraîche", 20cl '
    assert back["SKU1"]["PRIX_UNITAIRE"] == "1.50" and back["SKU1"]["TOTAL"] == "72.00"
    docs = spark.read.text(store.path("supplier_json")).collect()
    assert len(docs) == 2  # one document per supplier


def test_supplier_files_on_a_mounted_disk_equal_those_of_sparks_writers(spark, folder, scratch_dir, monkeypatch):
    # supplier ids and names made up to need escapes in folder names and in CSV
    lines = daily.run_daily(Tables(spark, folder), _store(spark, Tables(spark, folder)), D, TS)
    ids = spark.createDataFrame([("A b%c:d/é",), ("x=1 [2]^{3}",), ("q'\"#*?\\",), ("plain",)], "id string")
    lines = lines.crossJoin(ids).withColumns({"supplier_id": F.col("id"), "product_name": F.expr("nullif(product_name, 'x')")}).drop("id").localCheckpoint()

    def written(name):
        root = os.path.join(scratch_dir, name)
        supplier_files.write_supplier_csv(lines, f"{root}/csv", D)
        supplier_files.write_supplier_json(lines, f"{root}/json", D, TS)
        found = [(os.path.relpath(d, root), f, open(os.path.join(d, f), "rb").read()) for d, _, files in os.walk(root) for f in files if f.startswith(("part", ".part"))]
        return sorted((d, f.startswith("."), text) for d, f, text in found)

    own = written("own")
    assert len(own) == 8 and written("own") == own  # one file per supplier and kind, without checksum files, also when written again
    monkeypatch.setattr(supplier_files, "local_path", lambda *_: None)
    assert [x for x in written("spark") if not x[1]] == own


def test_no_demand_fails_and_backfill_skips(spark, folder):
    t = Tables(spark, folder)
    store = _store(spark, t)
    with pytest.raises(daily.NoDemandError):
        daily.run_daily(t, store, "2025-12-05", TS)
    lines = daily.backfill(t, store, "2025-11-30", "2025-12-03", TS)
    assert {str(r["order_date"]) for r in lines.collect()} == {"2025-12-01", "2025-12-02"}
    assert store.is_done("2025-12-01") and not store.is_done("2025-11-30")
    # a resumed backfill skips finished dates and returns the same lines
    again = daily.backfill(t, store, "2025-11-30", "2025-12-03", TS)
    assert sorted(again.collect()) == sorted(lines.collect())


def test_backfill_equals_single_days(spark, folder):
    t = Tables(spark, folder)
    one = _store(spark, t)
    both = daily.backfill(t, one, "2025-12-01", "2025-12-02", TS).drop("calculated_at")
    singles = None
    for d in ("2025-12-01", "2025-12-02"):
        df = daily.run_daily(t, _store(spark, t), d, TS).drop("calculated_at")
        singles = df if singles is None else singles.unionByName(df)
    assert sorted(both.collect()) == sorted(singles.collect())


def test_upserts_apply_twice_unchanged(spark, folder):
    t = Tables(spark, folder)
    store = _store(spark, t)
    from shelfwise.operators import replenishment

    inputs = replenishment.daily_inputs(t.store_orders, t.stock_snapshots, t.products, t.product_supplier,
                                        t.suppliers, t.safety_stock, D)
    lines = replenishment.order_lines(inputs, TS)
    once = sorted(daily.upsert_supplier_orders(store, lines, D, TS).collect())
    twice = sorted(daily.upsert_supplier_orders(store, lines, D, TS).collect())
    assert once == twice
    keys = [(r["order_date"], r["supplier_id"], r["sku_id"]) for r in once]
    assert len(keys) == len(set(keys))
    assert any(r["sku_id"] == "SKU9" for r in once)  # unmatched stored rows stay


def test_day_from_raw_files(spark, folder):
    # made-up upload files: two stores' orders (one line cut in half) and one warehouse's stock
    t = Tables(spark, folder)
    orders = spark.createDataFrame(
        [
            (1, "a", "ST1", "lines", '{"order_id": "A", "sku_id": "SKU1", "quantity": 40}\n{"order_id": "B", "sku'),
            (2, "b", "ST2", "array", '[{"order_id": "C", "sku_id": "SKU1", "quantity": "20"}, {"order_id": "D", "sku_id": "SKU2", "quantity": 1}]'),
        ],
        "file_id long, path string, store_id string, layout string, body string",
    ).withColumn("order_date", F.lit(D).cast("date"))
    header = "snapshot_date,warehouse_id,sku_id,available_stock,reserved_stock"
    stock = spark.createDataFrame([(f"{header}\n{D},WH01,SKU1,30,5\n",)], "body string").withColumn("file_date", F.lit(D).cast("date"))
    full = _store(spark, t)
    lines = raw_day.run_from_files(orders, stock, t, full, D, TS).collect()
    # demand 40 + 20, stock 30 - 5, safety 10 -> net 45 -> packs of 6 -> 48; SKU2 has the default stock
    assert [(r["sku_id"], r["demand"], r["net_demand"], r["order_quantity"]) for r in lines] == [("SKU1", 60, 45, 48)]
    steps = _store(spark, t)
    with pytest.raises(ingest.NothingLandedError):
        raw_day.run_from_files(orders, stock, t, steps, D, TS, "process")
    assert raw_day.run_from_files(orders, stock, t, steps, D, TS, "ingest") is None
    assert raw_day.run_from_files(orders, stock, t, steps, D, TS, "process").collect() == lines
    assert len(spark.read.text(steps.path("supplier_json")).collect()) == 1


def test_replaced_date_keeps_old_rows_until_the_new_are_complete(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    for day in (D, "2025-12-01"):
        replace_date(spark.range(3), path, "day", day)
    failing = spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        replace_date(failing, path, "day", D)
    assert spark.read.parquet(path).count() == 6
    own = spark.read.parquet(path).where(F.col("day") == D).selectExpr("id + 10 as id")
    replace_date(own, path, "day", D)
    assert sorted(r["id"] for r in spark.read.parquet(path).where(F.col("day") == D).collect()) == [10, 11, 12]
    replace_date(spark.range(0), path, "day", D)
    assert [str(r["day"]) for r in spark.read.parquet(path).collect()] == ["2025-12-01"] * 3


def test_stockout_before_delivery(spark, folder):
    t = Tables(spark, folder)
    rows = outlook.stockout_before_delivery(t.store_orders, t.stock_snapshots, t.safety_stock, t.products, t.product_supplier, t.suppliers, D)
    got = {r["sku_id"]: (r["supplier_id"], r["units"], r["days"], r["free_stock"], r["lead_time_days"], r["days_of_cover"]) for r in rows.collect()}
    # SKU1 sells 140 in two days and has 25 left; SKU2 has the default stock of 50; SKU4 has no primary supplier
    assert got == {"SKU1": ("SUP1", 140, 2, 25, 2, 50 / 140), "SKU3": ("SUP3", 50, 2, 30, 3, 60 / 50)}
