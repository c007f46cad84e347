"""Data checks find planted faults and stay quiet on clean rows; ingest lands and quarantines."""

import datetime as dt
import os

import pytest

from shelfwise.operators import checks, orders
from shelfwise.plans import ingest, verify
from tests.fixtures import SCHEMAS, TS

D2 = dt.date(2025, 12, 2)


def test_master_constraint_violations(spark):
    products = spark.createDataFrame(
        [("SKU1", "A", "X", None, 1, 1, TS), ("SKU1", "B", "X", None, 1, 1, TS), (None, "C", "X", None, 1, 1, TS),
         ("S" * 51, "D", "X", None, 1, 1, TS)], SCHEMAS["products"])
    suppliers = spark.createDataFrame([("SUP1", "n", TS)], SCHEMAS["suppliers"])
    links = spark.createDataFrame([(1, "SKU1", "SUP1", 1, True), (2, "SKU1", "SUP1", 1, False), (3, "SKU9", "SUP7", 1, True)],
                                  SCHEMAS["product_supplier"])
    safety = spark.createDataFrame([(1, "SKU1", "WH00", 1, TS)], SCHEMAS["safety_stock"])
    found = {(r["table_name"], r["rule"], r["value"], r["occurrences"]) for r in
             checks.master_constraint_violations(products, suppliers, links, safety).collect()}
    assert found == {
        ("products", "PK_DUPLICATE", "SKU1", 2), ("products", "PK_NULL", None, 1), ("products", "LENGTH", "S" * 51, 1),
        ("product_supplier", "UNIQUE_DUPLICATE", "SKU1|SUP1", 2), ("product_supplier", "FK_MISSING", "SKU9", 1),
        ("product_supplier", "FK_MISSING", "SUP7", 1),
    }
    clean = checks.master_constraint_violations(products.limit(0), suppliers, links.limit(0), safety.limit(0))
    assert clean.count() == 0


def test_misaligned_rows_and_quarantine(spark):
    stock = spark.createDataFrame([("2025-12-02", "WH00", "17", "WH00", "SKU5", None, D2), ("2025-12-02", "WH00", "SKU5", "1", "2", None, D2)],
                                  SCHEMAS["stock_snapshots"])
    assert [r["sku_id"] for r in checks.misaligned_stock_rows(stock, "2025-12-02").collect()] == ["17"]
    lines = spark.createDataFrame([("O1", "S", None, 0, "N/A", D2), ("O2", "S", "sku1", 2, "2025-12-02T01:02:03Z", D2),
                                   ("O3", "S", "SKU1", 2, "2025-12-02 01:02:03.5", D2)], SCHEMAS["store_orders"])
    products = spark.createDataFrame([("SKU1", "n", None, None, 1, 1, TS)], SCHEMAS["products"])
    got = {r["order_id"]: r["reasons"] for r in orders.order_line_quarantine(lines, products, "2025-12-02").collect()}
    assert got == {"O1": ["NULL_SKU", "NON_POSITIVE_QUANTITY", "BAD_TIMESTAMP"], "O2": ["UNKNOWN_SKU"]}


def test_ingest_lands_quarantines_and_verifies(spark, scratch_dir):
    # made-up raw order files for the test: one clean, one with a cut line, one cut array
    files = spark.createDataFrame([
        (1, "raw/orders/date=2025-12-09/store_id=ST1/orders.json", dt.date(2025, 12, 9), "ST1", "lines",
         '{"order_id": "A", "sku_id": "SKU1", "quantity": 2}\n\n{"order_id": "B", "sku'),
        (2, "raw/orders/date=2025-12-09/store_id=ST2/orders.json", dt.date(2025, 12, 9), "ST2", "array", '[{"order_id": "C"'),
    ], SCHEMAS["landing_files"])
    zone = os.path.join(scratch_dir, "zone")
    report = {r["file_id"]: r for r in ingest.ingest_store_order_files(files, zone, "2025-12-09").collect()}
    assert (report[1]["records_landed"], report[1]["records_rejected"], report[1]["file_rejected"]) == (1, 1, False)
    assert (report[2]["records_landed"], report[2]["records_rejected"], report[2]["file_rejected"]) == (0, 0, True)
    assert ingest.read_order_zone(spark, zone).count() == 1
    assert spark.read.parquet(os.path.join(zone, "quarantine")).count() == 2
    checks_ = {(r["check"], r["subject"]): r["ok"] for r in verify.verify_ingest(spark, files, zone, scratch_dir, "2025-12-09").collect()}
    assert checks_[("store_landed", "ST1")] and not checks_[("store_landed", "ST2")]
    assert checks_[("date_landed", "2025-12-09")] and not checks_[("master_present", "products")]
    with pytest.raises(ingest.NothingLandedError):
        ingest.ingest_store_order_files(files.where("file_id = 2"), os.path.join(scratch_dir, "zone2"), "2025-12-09")
