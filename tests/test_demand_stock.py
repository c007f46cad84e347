"""Demand and stock operators on small hand-made rows, odd rows included."""

import datetime as dt

from shelfwise.operators import demand, stock

D = "2025-12-02"
DAY = dt.date(2025, 12, 2)
ORDERS = "order_id string, store_id string, sku_id string, quantity int, order_timestamp string, order_date date"
STOCK = ("snapshot_date string, warehouse_id string, sku_id string, available_stock string, reserved_stock string, "
         "safety_stock string, file_date date")


def test_daily_demand_rules(spark):
    rows = [
        ("O1", "S1", "SKU1", 5, "t", DAY),
        ("O1", "S1", "SKU1", 5, "t", DAY),  # exact repeat counts twice
        ("O2", "S1", "SKU2", 5, "t", DAY),
        ("O3", "S1", "SKU2", -5, "t", DAY),  # return cancels: no row
        ("O4", "S1", None, 3, "t", DAY),
        ("O5", "S1", "", 3, "t", DAY),
        ("O6", "S1", "sku1", 2, "t", DAY),  # case matters
        ("O7", "S1", "SKU3", None, "t", DAY),  # only a null quantity: no row
        ("O8", "S1", "SKU1", 4, "t", dt.date(2025, 12, 3)),  # other day
    ]
    out = {r["sku_id"]: (r["total_demand"], r["order_count"]) for r in demand.daily_demand(spark.createDataFrame(rows, ORDERS), D).collect()}
    assert out == {"SKU1": (10, 2), "sku1": (2, 1)}


def test_daily_demand_does_not_depend_on_partitioning(spark):
    rows = [(f"O{i}", "S1", f"SKU{i % 7}", i % 5 - 1, "t", DAY) for i in range(500)]
    df = spark.createDataFrame(rows, ORDERS)
    a = sorted(demand.daily_demand(df.repartition(1), D).collect())
    b = sorted(demand.daily_demand(df.repartition(13).orderBy("quantity"), D).collect())
    assert a == b


def _stock(spark, rows):
    return spark.createDataFrame([(D, *r, DAY) for r in rows], STOCK)


def test_stock_sum_and_last_policies(spark):
    s = _stock(spark, [("WH00", "SKU1", "100", "10", None), ("WH01", "SKU1", "5", "0", None)])
    summed = stock.stock_per_sku_sum(s, None, D).collect()[0]
    assert (summed["available_stock"], summed["reserved_stock"], summed["safety_stock"], summed["warehouses"]) == (105, 10, 10, 2)
    last = stock.stock_per_sku_last(s, D).collect()[0]
    assert (last["warehouse_id"], last["available_stock"], last["reserved_stock"]) == ("WH01", 5, 0)


def test_stock_defaults_when_unusable(spark):
    # a null reserved cell makes the row unusable: the defaults apply
    s = _stock(spark, [("WH00", "SKU1", "5", None, None), ("WH00", "SKU2", " 12 ", "x3", "7")])
    out = {r["sku_id"]: r for r in stock.stock_per_sku_sum(s, None, D).collect()}
    assert (out["SKU1"]["available_stock"], out["SKU1"]["reserved_stock"], out["SKU1"]["safety_stock"]) == (50, 0, 10)
    assert out["SKU1"]["stock_defaulted"] and out["SKU2"]["stock_defaulted"]
    last = {r["sku_id"]: r for r in stock.stock_per_sku_last(s, D).collect()}
    assert last["SKU1"]["stock_defaulted"] and last["SKU1"]["available_stock"] == 50


def test_stock_safety_sources(spark):
    s = _stock(spark, [("WH00", "SKU1", "5", "0", "7"), ("WH03", "SKU1", "5", "0", "8"), ("WH00", "SKU2", "5", "0", None)])
    safety = spark.createDataFrame([("SKU2", "WH00", 4), ("SKU2", "WH01", 6), ("SKU3", "WH00", None)],
                                   "sku_id string, warehouse_id string, safety_stock_level int")
    out = {r["sku_id"]: r["safety_stock"] for r in stock.stock_per_sku_sum(s, safety, D).collect()}
    assert out == {"SKU1": 15, "SKU2": 10}


def test_repeated_stock_rows_count_once(spark):
    s = _stock(spark, [("WH01", "SKU7", "20", "1", None), ("WH01", "SKU7", "20", "1", None), ("WH01", "SKU7", "30", "2", None)])
    r = stock.stock_per_sku_sum(s, None, D).collect()[0]
    assert (r["available_stock"], r["reserved_stock"], r["warehouses"]) == (50, 3, 1)
