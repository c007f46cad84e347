"""Plan shape: date filters reach the scan, columns are pruned, no Python UDF runs."""

import os

from shelfwise.plans import named
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    root = os.path.join(data_dir(), "sf0.01")
    plan = _plan(named.order_lines(spark, root))
    assert "EqualTo(order_date,2025-12-02)" in plan and "EqualTo(file_date,2025-12-02)" in plan
    assert "ReadSchema: struct<sku_id:string,quantity:int,order_date:date>" in plan
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    # demand is aggregated map-side before the shuffle
    assert "partial_sum" in plan


def test_no_python_in_any_report_plan(spark):
    root = os.path.join(data_dir(), "sf0.01")
    for name in ("daily_demand", "stock_per_sku_sum", "replenishment_exceptions", "validate_json_lines",
                 "read_order_json_arrays", "top_skus_by_store", "approx_distinct_skus_per_warehouse"):
        plan = _plan(getattr(named, name)(spark, root))
        assert "EvalPython" not in plan and "InPandas" not in plan, name


def test_range_inputs_scan_orders_once(spark):
    from shelfwise.operators import replenishment
    from shelfwise.tables import Tables

    t = Tables(spark, os.path.join(data_dir(), "sf0.01"))
    inputs = replenishment.range_inputs(t.store_orders, t.stock_snapshots, t.products, t.product_supplier,
                                        t.suppliers, t.safety_stock, "2025-11-26", "2025-12-08")
    plan = inputs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("store_orders.parquet") == 1
    # both the order and the stock scan carry the range as data filters
    assert plan.count(">= 2025-11-26)") >= 2 and plan.count("<= 2025-12-08)") >= 2
