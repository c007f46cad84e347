"""File sources: raw order folders, stock and master CSV, and the raw zone listing."""

import datetime as dt
import os

import pytest

from shelfwise.operators.checks import raw_zone_files, raw_zone_inventory
from shelfwise.sources import csv_files, raw_orders, stock_files


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_order_folders(spark, scratch_dir):
    # made-up store files for the test, one per layout
    root = os.path.join(scratch_dir, "raw")
    _write(f"{root}/date=2025-12-09/store_id=ST1/orders.json", '{"order_id": "A", "store_id": "OTHER", "quantity": 1}\n')
    _write(f"{root}/date=2025-12-09/store_id=ST2/orders.json", '[\n  {\n    "order_id": "B",\n    "quantity": "3"\n  }\n]')
    files = raw_orders.scan_order_files(spark, root)
    layouts = {r["store_id"]: r["layout"] for r in files.collect()}
    assert layouts == {"ST1": "lines", "ST2": "array"}
    lines = raw_orders.read_order_json_lines(files).collect()
    assert [(r["order_id"], r["store_id"], r["order_date"]) for r in lines] == [("A", "ST1", dt.date(2025, 12, 9))]
    arrays = raw_orders.read_order_json_arrays(files).collect()
    assert [(r["order_id"], r["quantity"]) for r in arrays] == [("B", 3)]
    listed = {r["store_id"]: (r["files"], r["bytes"]) for r in raw_zone_files(spark, root).collect()}
    from_bodies = {r["store_id"]: (r["files"], r["bytes"]) for r in raw_zone_inventory(files).collect()}
    assert listed == from_bodies


def test_stock_folder_with_both_headers(spark, scratch_dir):
    # made-up warehouse files: one without, one with a safety column and quoted cells, one with a header only
    root = os.path.join(scratch_dir, "stock")
    header = "snapshot_date,warehouse_id,sku_id,available_stock,reserved_stock"
    _write(f"{root}/date=2025-12-02/stock_WH01.csv", header + "\n2025-12-02,WH01,SKU1, 12 ,3\n2025-12-02,WH01,SKU1, 12 ,3\n")
    _write(f"{root}/date=2025-12-02/stock_WH00.csv", header + ',safety_stock\r\n"2025-12-02","WH00","","4","5","6"\r\n')
    _write(f"{root}/date=2025-12-03/stock_WH02.csv", header + "\n")
    rows = sorted(tuple(r) for r in stock_files.scan_stock_csv(spark, root).select("warehouse_id", "sku_id", "available_stock", "reserved_stock", "safety_stock", "file_date").collect())
    day = dt.date(2025, 12, 2)
    assert rows == [("WH00", None, "4", "5", "6", day), *[("WH01", "SKU1", " 12 ", "3", None, day)] * 2]
    _write(f"{root}/date=2025-12-03/stock_WH03.csv", "warehouse_id,snapshot_date,sku_id,available_stock,reserved_stock\n")
    with pytest.raises(Exception, match="unknown stock file header"):
        stock_files.scan_stock_csv(spark, root).collect()


def test_master_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "suppliers.csv")
    # made-up supplier names with a comma, quotes, an accent and edge spaces
    _write(path, 'supplier_id,supplier_name\nSUP1/B,"Alpha, ""Inc."""\nSUP2," Béta "\n')
    rows = {r["supplier_id"]: r["supplier_name"] for r in csv_files.scan_master_csv(spark, path, "suppliers").collect()}
    assert rows == {"SUP1/B": 'Alpha, "Inc."', "SUP2": " Béta "}
