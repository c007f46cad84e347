"""A tiny made-up table folder for job tests; every value is invented for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

D1 = dt.date(2025, 12, 1)
D2 = dt.date(2025, 12, 2)
TS = dt.datetime(2025, 1, 1, 0, 0)

SCHEMAS = {
    "products": "sku_id string, product_name string, category string, unit_price decimal(10,2), pack_size int, "
    "min_order_quantity int, created_at timestamp_ntz",
    "suppliers": "supplier_id string, supplier_name string, created_at timestamp_ntz",
    "product_supplier": "link_id bigint, sku_id string, supplier_id string, lead_time_days int, is_primary boolean",
    "safety_stock": "safety_id bigint, sku_id string, warehouse_id string, safety_stock_level int, created_at timestamp_ntz",
    "store_orders": "order_id string, store_id string, sku_id string, quantity int, order_timestamp string, order_date date",
    "stock_snapshots": "snapshot_date string, warehouse_id string, sku_id string, available_stock string, "
    "reserved_stock string, safety_stock string, file_date date",
    "landing_files": "file_id bigint, path string, order_date date, store_id string, layout string, body string",
    "placed_orders": "order_date date, supplier_id string, order_id string, sku_id string, quantity int, status string, "
    "generated_at timestamp_ntz",
    "demand_history": "calculation_date date, sku_id string, total_demand int, available_stock int, net_demand int, "
    "final_order_quantity int, calculated_at timestamp_ntz",
}


def price(x: str) -> decimal.Decimal:
    return decimal.Decimal(x)


def base_rows() -> dict[str, list[tuple]]:
    return {
        "products": [
            ("SKU1", 'Crème "fraîche", 20cl ', "DAIRY", price("1.50"), 6, 10, TS),
            ("SKU2", "Bread", "BAKERY", None, 1, None, TS),
            ("SKU3", "Soap", "CLEANING", price("2.00"), None, 24, TS),
            ("SKU4", "Orphan", "CLEANING", price("3.00"), 1, 1, TS),
        ],
        "suppliers": [("SUP1", "Alpha, Inc.", TS), ("SUP2/B", "Béta", TS), ("SUP3", None, TS)],
        "product_supplier": [
            (1, "SKU1", "SUP1", 2, True),
            (2, "SKU2", "SUP2/B", None, True),
            (3, "SKU3", "SUP1", 3, True),
            (4, "SKU3", "SUP3", 3, True),  # two primaries: the greatest id wins
            (5, "SKU4", "SUP1", 1, False),  # no primary link
        ],
        "safety_stock": [(1, "SKU1", "WH00", 4, TS), (2, "SKU1", "WH01", 6, TS)],
        "store_orders": [
            ("O1", "ST1", "SKU1", 30, "2025-12-02T08:00:00.000001", D2),
            ("O1", "ST1", "SKU1", 30, "2025-12-02T08:00:00.000001", D2),
            ("O2", "ST2", "SKU2", 3, "2025-12-01 23:00:00", D2),
            ("O3", "ST2", "SKU3", 50, "N/A", D2),
            ("O4", "ST1", "SKU4", 9, None, D2),
            ("O5", "ST1", "", 2, "2025-12-02T09:00:00Z", D2),
            ("O6", "ST1", "SKU1", 80, "2025-12-01T10:00:00", D1),
        ],
        "stock_snapshots": [
            ("2025-12-02", "WH00", "SKU1", "20", "5", None, D2),
            ("2025-12-02", "WH01", "SKU1", " 10 ", "0", None, D2),
            ("2025-12-02", "WH00", "SKU2", "1", "x", None, D2),
            ("2025/12/02", "WH03", "SKU3", "30", "0", "12", D2),
            ("2025-12-01", "WH00", "SKU1", "0", "0", None, D1),
        ],
        "landing_files": [],
        "placed_orders": [
            (D2, "SUP1", "old-1", "SKU1", 6, "SENT", TS),
            (D2, "SUP9", "old-2", "SKU9", 1, "GENERATED", TS),
            (D1, "SUP1", "old-3", "SKU1", 5, "GENERATED", TS),
        ],
        "demand_history": [(D1, "SKU1", 80, 0, 90, 90, TS), (D2, "SKU9", 1, 50, 0, 0, TS)],
    }


def write_tables(spark, root: str, rows: dict[str, list[tuple]] | None = None) -> str:
    rows = rows or base_rows()
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
