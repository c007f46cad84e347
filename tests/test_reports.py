"""Reports over the made-up tables, against results worked out by hand from their rules."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import named
from tests.fixtures import D1, D2, write_tables

CREME = 'Crème "fraîche", 20cl '

EXPECTED = {
    # SKU1: 60 sold + 10 safety - (30 - 5) free = 45, in packs of 6.  SKU3: 50 + 12 - 30 = 32, no pack size.
    # SKU2 has no usable stock row, so the default of 50 covers it; SKU4 has no primary supplier.
    "order_lines": (
        ["supplier_id", "sku_id", "demand", "available_stock", "reserved_stock", "safety_stock", "net_demand", "order_quantity", "total_price"],
        {("SUP1", "SKU1", 60, 30, 5, 10, 45, 48, Decimal("72.00")), ("SUP3", "SKU3", 50, 30, 0, 12, 32, 32, Decimal("64.00"))},
    ),
    "run_summary": (None, {(D2, 2, 2, Decimal("136.00"), 4, 68.0, 40.0)}),
    "late_order_lines": (None, {(D2, 6, 1, 1, 1), (D1, 1, 0, 0, None)}),
    "duplicate_order_lines": (None, {("O1", "ST1", "SKU1", 30, "2025-12-02T08:00:00.000001", D2, 2)}),
    "one_supplier_per_sku": (
        None,
        {
            ("SKU1", "SUP1", CREME, "Alpha, Inc.", Decimal("1.50"), 6, 10, 2, 1),
            ("SKU2", "SUP2/B", "Bread", "Béta", None, 1, 0, 7, 1),
            ("SKU3", "SUP3", "Soap", None, Decimal("2.00"), 1, 24, 3, 2),
        },
    ),
    "top_products_of_day": (None, {("SKU1", CREME, 60), ("SKU3", "Soap", 50), ("SKU4", "Orphan", 9), ("SKU2", "Bread", 3)}),
    "top_skus_by_store": (None, {("ST1", 1, "SKU1", 60), ("ST1", 2, "SKU4", 9), ("ST2", 1, "SKU3", 50), ("ST2", 2, "SKU2", 3)}),
    # SKU3's snapshot date is not written as YYYY-MM-DD, so its row has no date.
    "stock_by_category": (["category", "stock_disponible"], {("DAIRY", 30), ("BAKERY", 1)}),
    "demand_audit_reconciliation": (None, {(D1, "SKU1", 80, 80, 0, True), (D2, "SKU9", 1, None, None, False)}),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports") / "tables"))


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    columns, rows = EXPECTED[name]
    result = getattr(named, name)(spark, root)
    got = [tuple(r) for r in result.select(*(columns or result.columns)).collect()]
    assert len(got) == len(rows) and set(got) == rows


def test_change_set_names_every_difference(spark, root):
    got = {tuple(r) for r in named.order_change_set(spark, root, "2025-12-02").collect()}
    assert got == {("SUP1", "SKU1", "UPDATE", 6, 48), ("SUP3", "SKU3", "INSERT", None, 32), ("SUP9", "SKU9", "REMOVE", 1, None)}


def test_preview_shows_the_columns_asked_for(spark, root):
    assert [tuple(r) for r in named.table_preview(spark, root, "products", 10, ["sku_id"]).collect()] == [("SKU1",), ("SKU2",), ("SKU3",), ("SKU4",)]


def test_order_ids_depend_on_date_supplier_and_sku_only(spark, root):
    first, again = ({(r["supplier_id"], r["sku_id"]): r["order_id"] for r in named.order_lines(spark, root, "2025-12-02", ts).collect()} for ts in ("2025-12-02 06:00:00", "2025-12-03 07:00:00"))
    assert first == again and len(set(first.values())) == 2
    assert named.order_lines(spark, root, "2025-12-02", "2025-12-03 07:00:00").first()["calculated_at"] == dt.datetime(2025, 12, 3, 7)
