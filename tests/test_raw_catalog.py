"""Catalog names over raw files and over converted zones: values seen through SQL."""

import datetime as dt
import os

import pytest

from shelfwise.plans import catalog, raw_catalog
from tests.fixtures import base_rows, write_tables

DAY = dt.date(2025, 12, 9)
STOCK_HEADER = "snapshot_date,warehouse_id,sku_id,available_stock,reserved_stock"


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def zone(scratch_dir):
    # made-up raw files for the test: a cut line, a file cut short, both stock headers
    _write(f"{scratch_dir}/orders/date=2025-12-09/store_id=ST1/a.json", '{"order_id": "A", "sku_id": "S1", "quantity": " 2 "}\n{"order_id": "B",\n\n{"order_id": "it\'s"}\n')
    _write(f"{scratch_dir}/orders/date=2025-12-09/store_id=ST2/b.json", '\n[{"order_id": "C", "sku_id": "S2", "quantity": 3},\n {"order_id": "D"}]')
    _write(f"{scratch_dir}/orders/date=2025-12-09/store_id=ST2/c.json", '[{"order_id": "E"},\n{"order_id": "F"}\n')
    _write(f"{scratch_dir}/stock/date=2025-12-09/a.csv", STOCK_HEADER + '\n2025-12-09,WH1,"S1", 4 ,""\n')
    _write(f"{scratch_dir}/stock/date=2025-12-09/b.csv", STOCK_HEADER + ",safety_stock\r\n2025-12-09,WH2,S1,1,2,3\r\n")
    _write(f"{scratch_dir}/master/products/p.csv", 'sku_id,product_name,category,unit_price,pack_size,min_order_quantity\nS1,"Tea, ""green"" ",DRINKS,1.50,6,\n')
    _write(f"{scratch_dir}/master/suppliers/s.csv", "supplier_id,supplier_name\nSUP1, Béta \n")
    _write(f"{scratch_dir}/master/product_supplier/l.csv", "sku_id,supplier_id,lead_time_days,is_primary\nS1,SUP1,2,true\n")
    _write(f"{scratch_dir}/master/safety_stock/s.csv", "sku_id,warehouse_id,safety_stock_level\nS1,WH1,4\nS1,WH2,4\n")
    return scratch_dir


def test_raw_files_by_name(spark, zone):
    def register():
        return raw_catalog.register_raw_files(spark, "raw_names", f"{zone}/orders", f"{zone}/stock", f"{zone}/master")

    assert register() == register() == "raw_names"
    orders = spark.sql("select order_id, sku_id, quantity, store_id, order_date from raw_names.orders_raw order by order_id").collect()
    assert [tuple(r) for r in orders] == [("A", "S1", 2, "ST1", DAY), ("C", "S2", 3, "ST2", DAY), ("D", None, None, "ST2", DAY), ("it's", None, None, "ST1", DAY)]
    stock = spark.sql("select * from raw_names.stock_raw order by warehouse_id").collect()
    assert [tuple(r) for r in stock] == [("2025-12-09", "WH1", "S1", " 4 ", None, None, DAY), ("2025-12-09", "WH2", "S1", "1", "2", "3", DAY)]
    assert spark.table("raw_names.products").first()["product_name"] == 'Tea, "green" '
    assert spark.table("raw_names.suppliers").first()["supplier_name"] == " Béta "
    counts = {r["name"]: tuple(r)[1:] for r in raw_catalog.raw_file_counts(spark, "raw_names").collect()}
    assert counts == {
        "orders_raw": (4, 2, 2), "stock_raw": (2, 1, 1), "products": (1, 1, None), "suppliers": (1, None, None),
        "product_supplier": (1, 1, None), "safety_stock": (2, 1, None),
    }
    _write(f"{zone}/orders/date=2025-12-10/store_id=ST1/a.json", '{"order_id": "G"}')
    register()
    assert spark.table("raw_names.orders_raw").count() == 5


def test_unknown_stock_header_fails_the_query(spark, zone):
    raw_catalog.register_raw_files(spark, "bad_header", f"{zone}/orders", f"{zone}/stock", f"{zone}/master")
    _write(f"{zone}/stock/date=2025-12-09/c.csv", "warehouse_id,sku_id\nWH1,S1\n")
    spark.catalog.refreshTable("bad_header.stock_raw_files")
    with pytest.raises(Exception, match="unknown stock file header"):
        spark.table("bad_header.stock_raw").collect()


def test_clean_views_type_their_cells(spark, scratch_dir):
    root = write_tables(spark, os.path.join(scratch_dir, "tables"), base_rows())
    orders = spark.read.parquet(f"{root}/store_orders.parquet").withColumnRenamed("order_date", "date")
    orders.write.partitionBy("date", "store_id").parquet(f"{scratch_dir}/o")
    spark.read.parquet(f"{root}/stock_snapshots.parquet").withColumnRenamed("file_date", "date").write.partitionBy("date").parquet(f"{scratch_dir}/s")
    catalog.register_catalog(spark, "clean_names", f"{scratch_dir}/o", f"{scratch_dir}/s", root)
    stock = spark.sql("select sku_id, available_stock, reserved_stock, stock_date from clean_names.stock_clean where warehouse_id in ('WH01', 'WH03') order by sku_id").collect()
    assert [tuple(r) for r in stock] == [("SKU1", 10, 0, dt.date(2025, 12, 2)), ("SKU3", 30, 0, None)]
    times = spark.sql("select order_id, order_timestamp from clean_names.orders_clean where order_id in ('O2', 'O3') order by order_id").collect()
    assert [tuple(r) for r in times] == [("O2", dt.datetime(2025, 12, 1, 23)), ("O3", None)]
