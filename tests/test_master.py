"""Master data: loading with defaults, constraint checks and profiles against values written by hand, ranges of database keys."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import checks
from shelfwise.plans import profiling
from shelfwise.sinks.master import load_master

RUN = "2025-12-02 06:00:00"
STAMP = dt.datetime(2025, 12, 2, 6)


def test_loaded_rows_have_types_and_defaults(spark, scratch_dir):
    links = spark.createDataFrame([("7", "S1", "P1", "3", None), ("8", "S2", "P1", None, "true")], "link_id string, sku_id string, supplier_id string, lead_time_days string, is_primary string")
    stored = load_master(links, "product_supplier", RUN, f"{scratch_dir}/links")
    assert stored.dtypes == [("link_id", "bigint"), ("sku_id", "string"), ("supplier_id", "string"), ("lead_time_days", "int"), ("is_primary", "boolean")]
    assert sorted(tuple(r) for r in stored.collect()) == [(7, "S1", "P1", 3, False), (8, "S2", "P1", None, True)]
    missing = load_master(links.drop("is_primary"), "product_supplier", RUN, f"{scratch_dir}/unmarked")
    assert [r["is_primary"] for r in missing.collect()] == [False, False]

    products = spark.createDataFrame([("S1", "Tea, green", None, "1.5", 6, 10, None), ("S2", "Milk", "Dairy", None, None, None, "2025-01-02 03:04:05")],
                                     "sku_id string, product_name string, category string, unit_price string, pack_size int, min_order_quantity int, created_at string")
    stored = load_master(products, "products", RUN, f"{scratch_dir}/products")
    assert sorted(tuple(r) for r in stored.collect()) == [
        ("S1", "Tea, green", None, Decimal("1.50"), 6, 10, STAMP),
        ("S2", "Milk", "Dairy", None, None, None, dt.datetime(2025, 1, 2, 3, 4, 5)),
    ]
    with pytest.raises(Exception, match="(?i)already exists"):
        load_master(products, "products", RUN, f"{scratch_dir}/products")


def test_violations_share_one_scan_per_table(spark, scratch_dir):
    tables = {
        "products": ([("S1", "a", "c"), ("S1", "b", "c"), (None, "x" * 256, "y" * 101), ("S3", "x" * 256, None)], "sku_id string, product_name string, category string"),
        "suppliers": ([("P1", "a"), ("P" * 21, "b")], "supplier_id string, supplier_name string"),
        "links": ([("S1", "P1"), ("S1", "P1"), ("S9", None)], "sku_id string, supplier_id string"),
        "safety": ([("S3", "W" * 21)], "sku_id string, warehouse_id string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}")
    found = checks.master_constraint_violations(*[spark.read.parquet(f"{scratch_dir}/{name}") for name in tables])
    assert {tuple(r) for r in found.collect()} == {
        ("products", "sku_id", "PK_DUPLICATE", "S1", 2), ("products", "product_name", "LENGTH", "x" * 256, 2), ("products", "category", "LENGTH", "y" * 101, 1),
        ("products", "sku_id", "PK_NULL", None, 1), ("suppliers", "supplier_id", "LENGTH", "P" * 21, 1), ("product_supplier", "sku_id,supplier_id", "UNIQUE_DUPLICATE", "S1|P1", 2),
        ("product_supplier", "sku_id", "FK_MISSING", "S9", 1), ("safety_stock", "warehouse_id", "LENGTH", "W" * 21, 1),
    }
    # four tables for keys, three references of two tables each, and one scan per table for all null and length rules
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 14


def test_raw_zone_profile(spark):
    day = dt.date(2025, 12, 9)
    files = spark.createDataFrame([(1, "raw/orders/date=2025-12-09/store_id=A/orders.json", day, "A", "lines", "12345")], "file_id long, path string, order_date date, store_id string, layout string, body string")
    orders = spark.createDataFrame([("o1", "A", "s1", 2), ("o1", "A", "s2", None), ("o2", "A", "s1", 4), ("o3", "B", "", -1), ("o3", "B", None, None), ("o4", "C", "s1", None)], "order_id string, store_id string, sku_id string, quantity int")
    stock = spark.createDataFrame([("W", "s1", " 5 ", "1"), ("W", "s1", "x", "2"), ("W", "", "1", None)], "warehouse_id string, sku_id string, available_stock string, reserved_stock string")
    products = spark.createDataFrame([("s1", "c", Decimal("2.00"), 6), ("s2", "c", None, 6)], "sku_id string, category string, unit_price decimal(10,2), pack_size int")
    rows = profiling.profile_raw_zone(files, orders, stock, products, {"products": products}).collect()
    got = {(r["section"], r["subject"], r["metric"]): r["value"] for r in rows}
    assert len(got) == len(rows)
    stores = {"A": (3, 2, 2, 6, 3.0), "B": (2, 1, 0, -1, -1.0), "C": (1, 1, 1, None, None)}
    for store, values in stores.items():
        assert tuple(got["store_orders", store, m] for m in ("lines", "orders", "skus", "units", "mean_quantity")) == values
    assert [got["warehouse_stock", "W", m] for m in ("rows", "distinct_skus", "total_available", "total_reserved")] == [3, 1, 6, 3]
    assert (got["raw_zone", "2025-12-09/A", "files"], got["raw_zone", "2025-12-09/A", "bytes"]) == (1, 5)
