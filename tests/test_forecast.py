"""Forecast and backtest against plain Python, day by day, and running totals over many ranges."""

import datetime as dt
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.operators.running import with_running_totals
from shelfwise.plans import named
from tests.conftest import data_dir


def _by_sku(spark, root):
    days = defaultdict(dict)
    for r in named.daily_demand_all_dates(spark, root).collect():
        days[r["sku_id"]][r["order_date"]] = r["total_demand"]
    return days


def test_forecast_follows_the_demand_days(spark):
    root = os.path.join(data_dir(), "sf0.001")
    first = named.Tables(spark, root).store_orders.agg(F.min("order_date")).first()[0]
    wanted = {}
    for sku, days in _by_sku(spark, root).items():
        size = gap = before = None
        for day in sorted(days):
            if before is None:
                size, gap = days[day], (day - first).days + 1
            else:
                size, gap = size + 0.1 * (days[day] - size), gap + 0.1 * ((day - before).days - gap)
            before = day
        wanted[sku] = (len(days), before, size, gap)
    rows = named.sparse_demand_forecast(spark, root).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        count, last, size, gap = wanted[r["sku_id"]]
        assert (r["demand_days"], r["last_demand"]) == (count, last)
        assert math.isclose(r["size"], size) and math.isclose(r["gap"], gap) and math.isclose(r["daily_forecast"], size / gap)


def test_backtest_replays_every_day(spark):
    root = os.path.join(data_dir(), "sf0.001")
    start = {r["sku_id"]: r for r in named.stock_per_sku_sum(spark, root, named.BACKFILL_FIRST).collect()}
    catalog = {r["sku_id"]: r for r in named.one_supplier_per_sku(spark, root).collect()}
    first, last = (dt.date.fromisoformat(d) for d in (named.BACKFILL_FIRST, named.BACKFILL_LAST))
    wanted = {}
    for sku, demand in _by_sku(spark, root).items():
        if sku not in catalog:
            continue
        item, row = catalog[sku], start.get(sku)
        stock, safety = (max(0, row["available_stock"] - row["reserved_stock"]), row["safety_stock"]) if row else (50, 10)
        due, out = defaultdict(int), [0] * 6
        for k in range((last - first).days + 1):
            stock += due[k]
            units = demand.get(first + dt.timedelta(k), 0)
            need = units + safety - stock if units else 0
            if need > 0:
                quantity = max(math.ceil(need / item["pack_size"]) * item["pack_size"], item["min_order_quantity"])
                due[k + max(item["lead_time_days"], 1)] += quantity
                out[3] += quantity
                out[4] += 1
            served = min(units, stock)
            stock -= served
            out[0] += units
            out[1] += served
            out[2] += units - served
            out[5] += served < units
        wanted[sku] = (sku, item["supplier_id"], *out, stock, out[1] / out[0])
    assert {r["sku_id"]: tuple(r) for r in named.replenishment_backtest(spark, root).collect()} == wanted


def test_running_totals_over_many_ranges(spark):
    rows = [(k, (k * 37) % 101, k % 7) for k in range(1000)]
    got = with_running_totals(spark.createDataFrame(rows, "id long, rank long, n long").repartition(5), [F.desc("rank"), F.asc("id")], {"sum": "n"}).collect()
    total = 0
    for place, (row, r) in enumerate(zip(sorted(rows, key=lambda r: (-r[1], r[0])), sorted(got, key=lambda r: r["position"]))):
        total += row[2]
        assert tuple(r) == (*row, place + 1, total)
