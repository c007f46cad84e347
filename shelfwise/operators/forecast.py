"""Looking ahead and back: expected demand of rare sellers, and how the ordering rule would have done."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date
from shelfwise.operators.demand import daily_demand_all_dates, demand_by_date
from shelfwise.operators.stock import DEFAULT_AVAILABLE, DEFAULT_SAFETY, stock_per_sku_sum

SMOOTHING = 0.1


def sparse_demand_forecast(orders: DataFrame) -> DataFrame:
    """Expected units per day by Croston's method: the usual size of a demand over the usual gap between two.

    Both are smoothed from one demand day to the next; days without demand
    change nothing.  A SKU's demand days are folded inside the JVM, one value
    per day.
    """
    first_day = orders.agg(F.min("order_date").alias("first_day"))
    days = daily_demand_all_dates(orders).groupBy("sku_id").agg(F.sort_array(F.collect_list(F.struct("order_date", "total_demand"))).alias("days"))
    state = "named_struct('day', {day}, 'size', {size}, 'gap', {gap})"
    start = state.format(day="days[0].order_date", size="double(days[0].total_demand)", gap="double(datediff(days[0].order_date, first_day) + 1)")
    step = state.format(
        day="d.order_date", size=f"s.size + {SMOOTHING}D * (d.total_demand - s.size)", gap=f"s.gap + {SMOOTHING}D * (datediff(d.order_date, s.day) - s.gap)"
    )
    folded = days.join(F.broadcast(first_day)).select("sku_id", F.size("days").cast("bigint").alias("demand_days"), F.expr(f"aggregate(slice(days, 2, size(days)), {start}, (s, d) -> {step})").alias("end"))
    return folded.select("sku_id", "demand_days", F.col("end.day").alias("last_demand"), "end.size", "end.gap", (F.col("end.size") / F.col("end.gap")).alias("daily_forecast"))


RESULT = ["demand", "served", "lost", "ordered", "orders", "short_days", "end_stock"]


def replay(demand: np.ndarray, stock: np.ndarray, safety: np.ndarray, pack: np.ndarray, least: np.ndarray, lead: np.ndarray) -> dict[str, np.ndarray]:
    """What many SKUs serve, lose and order when the ordering rule runs day by day; ``demand`` has one row per SKU.

    A delivery arrives before the demand of its day.  An order is placed before
    demand is served, and open orders are not counted against the need.
    """
    n, days = demand.shape
    due = np.zeros((n, days + 1), np.int64)
    out = {name: np.zeros(n, np.int64) for name in RESULT}
    stock, every = stock.copy(), np.arange(n)
    for day in range(days):
        stock += due[:, day]
        wanted = demand[:, day]
        need = np.where(wanted > 0, np.maximum(wanted + safety - stock, 0), 0)
        ordered = np.where(need > 0, np.maximum(-(-need // pack) * pack, least), 0)
        due[every, np.minimum(day + np.maximum(lead, 1), days)] += ordered
        served = np.minimum(wanted, stock)
        stock -= served
        for name, value in (("demand", wanted), ("served", served), ("lost", wanted - served), ("ordered", ordered), ("orders", ordered > 0), ("short_days", wanted > served)):
            out[name] += value
    return out | {"end_stock": stock}


def replenishment_backtest(
    orders: DataFrame, stock: DataFrame, safety_stock: DataFrame, catalog: DataFrame, first: str | _dt.date, last: str | _dt.date
) -> DataFrame:
    """How much demand each SKU would have met from ``first`` to ``last``, had it been ordered by the rule every day.

    ``catalog`` has one row per SKU.  Stock starts at the snapshot of the first
    day.  Many SKUs are replayed at once, one day after the other.
    """
    length = (_dt.date.fromisoformat(str(last)) - _dt.date.fromisoformat(str(first))).days + 1
    day = F.datediff("order_date", as_date(first))
    demand = demand_by_date(orders, first, last).groupBy("sku_id").agg(F.collect_list(F.struct(day.alias("day"), "total_demand")).alias("days"))
    start = stock_per_sku_sum(stock, safety_stock, first).select("sku_id", F.greatest(F.col("available_stock") - F.col("reserved_stock"), F.lit(0)).alias("stock"), F.col("safety_stock").alias("safety"))
    rows = demand.join(catalog, "sku_id").join(start, "sku_id", "left").fillna({"stock": DEFAULT_AVAILABLE, "safety": DEFAULT_SAFETY})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.zeros((len(batch), length), np.int64)
            days = batch.column("days")
            of = np.repeat(np.arange(len(batch)), np.diff(days.offsets.to_numpy()))
            flat = days.flatten()
            table[of, flat.field("day").to_numpy()] = flat.field("total_demand").to_numpy()
            numbers = [batch.column(c).to_numpy().astype(np.int64) for c in ("stock", "safety", "pack_size", "min_order_quantity", "lead_time_days")]
            result = replay(table, *numbers)
            yield pa.RecordBatch.from_arrays([batch.column("sku_id"), batch.column("supplier_id"), *[pa.array(result[c]) for c in RESULT]], names=["sku_id", "supplier_id", *RESULT])

    schema = "sku_id string, supplier_id string, " + ", ".join(f"{c} long" for c in RESULT)
    chosen = rows.select("sku_id", "supplier_id", "days", "stock", "safety", "pack_size", "min_order_quantity", "lead_time_days")
    return chosen.mapInArrow(run, schema).withColumn("fill_rate", F.col("served") / F.col("demand"))
