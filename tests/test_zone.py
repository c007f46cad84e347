"""Compaction of a raw order zone, stored date summaries, and order lines without stock across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sketches
from shelfwise.plans import named
from shelfwise.sinks import compaction
from shelfwise.streaming import shortage
from shelfwise.tables import read_table
from tests.conftest import data_dir

D1, D2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)


def _write_zone(spark, zone, rows):
    # made-up order lines with every kind of text that a rewrite could change
    lines = spark.createDataFrame(rows, "order_id string, store_id string, sku_id string, quantity int, order_timestamp string, date date")
    lines.withColumn("store", F.col("store_id")).repartition("date", "store").write.mode("append").partitionBy("date", "store").json(zone)


def _rows(df):
    return sorted((tuple(r) for r in df.select("order_id", "store_id", "sku_id", "quantity", "order_timestamp", "order_date").collect()), key=str)


def test_compaction_keeps_every_row(spark, scratch_dir, monkeypatch):
    zone, target = f"{scratch_dir}/zone", f"{scratch_dir}/target"
    rows = [(f"o{k}", f"S{k % 9}", sku, k if k % 5 else None, stamp, D1) for k, (sku, stamp) in enumerate([("a", " x "), ("a", " x "), (None, None), ("", "N/A"), (" b", ""), ("É\n\"", "\\")] * 20)]
    rows += rows[:7]
    _write_zone(spark, zone, rows)
    before = _rows(compaction.read_zone(spark, zone, target))
    assert before == sorted(rows, key=str)

    # a job that stops before its date is compared leaves the old files in use
    monkeypatch.setattr(compaction, "_fingerprints", lambda df: df.rdd.id())
    with pytest.raises(compaction.RowsDifferError):
        compaction.compact_zone(spark, zone, target)
    monkeypatch.undo()
    assert _rows(compaction.read_zone(spark, zone, target)) == before

    assert compaction.compact_zone(spark, zone, target) == ["date=2025-12-01"]
    report = compaction.zone_report(compaction.read_zone(spark, zone, target)).first()
    assert _rows(compaction.read_zone(spark, zone, target)) == before
    assert (report["lines"], report["stores"], report["orders"], report["skus"], report["files"]) == (127, 9, 120, 4, 1)

    _write_zone(spark, zone, [("p1", "S1", "a", 1, None, D2)])
    assert compaction.compact_zone(spark, zone, target, file_bytes=100) == ["date=2025-12-02"]
    assert compaction.compact_zone(spark, zone, target) == []
    assert len(_rows(compaction.read_zone(spark, zone, target))) == 128


def test_date_ranges_from_summaries(spark, scratch_dir):
    orders = read_table(spark, os.path.join(data_dir(), "sf0.1"), "store_orders")
    dates = sorted(r[0] for r in orders.select("order_date").distinct().collect())
    store = f"{scratch_dir}/summaries"
    sketches.summarise_new_dates(orders.where(F.col("order_date") < dates[5]), store)
    files = sorted(os.listdir(store))
    sketches.summarise_new_dates(orders, store)
    assert set(files) - {"_SUCCESS"} <= set(os.listdir(store))
    got = {(r[0], r[1]): r[2:] for r in sketches.distinct_by_date_range(sketches.read_summaries(spark, store)).collect()}
    table = orders.select("order_date", "order_id", "sku_id").toPandas()
    assert len(got) == len(dates) * (len(dates) + 1) // 2
    off = []
    for (first, last), (lines, skus, ids) in got.items():
        part = table[(table.order_date >= first) & (table.order_date <= last)]
        assert lines == len(part)
        for estimate, exact in ((skus, part.sku_id[part.sku_id != ""].nunique()), (ids, part.order_id.nunique())):
            off.append(abs(estimate - exact) / exact)
    assert sum(x <= 0.05 for x in off) >= 0.95 * len(off)


def test_small_ranges_are_exact(spark, scratch_dir):
    rows = [(f"o{k % 60}", "" if k % 9 == 0 else f"s{k % 80}", D1 if k % 2 else D2) for k in range(300)] + [("o1", None, D1)]
    sketches.summarise_new_dates(spark.createDataFrame(rows, "order_id string, sku_id string, order_date date"), f"{scratch_dir}/s")
    for r in sketches.distinct_by_date_range(sketches.read_summaries(spark, f"{scratch_dir}/s")).collect():
        part = [x for x in rows if r["first_date"] <= x[2] <= r["last_date"]]
        assert tuple(r)[2:] == (len(part), len({x[1] for x in part if x[1]}), len({x[0] for x in part}))


def test_no_orders_give_no_ranges(spark, scratch_dir):
    spark.createDataFrame([], "order_id string, sku_id string, order_date date").createOrReplaceTempView("no_orders")
    sketches.summarise_new_dates(spark.table("no_orders"), f"{scratch_dir}/s")
    assert sketches.distinct_by_date_range(sketches.read_summaries(spark, f"{scratch_dir}/s")).isEmpty()


def test_late_stock_clears_order_lines(spark, scratch_dir):
    orders, stock, out, state = (f"{scratch_dir}/{x}" for x in ("orders", "stock", "out", "state"))
    os.makedirs(orders)
    os.makedirs(stock)

    def answer():
        shortage.land_orders_and_stock(spark, orders, stock, out, state)  # each call is a restart
        return sorted(tuple(r)[:3] for r in shortage.orders_without_stock(spark, out).collect())

    def arrive(folder, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    assert answer() == []
    arrive(orders, [("o1", "S", "a", 1, D1), ("o1", "S", "a", 1, D1), ("o2", "S", "b", 1, D1), ("o3", "S", "", 1, D1), ("o4", "S", "a", None, D2)], shortage.LINE_SCHEMA)
    assert answer() == [("o1", "S", "a"), ("o1", "S", "a"), ("o2", "S", "b"), ("o4", "S", "a")]
    arrive(stock, [("x", "W", "a", " 5 ", "0", None, D1), ("x", "V", "a", "5", "0", None, D1), ("x", "W", "b", "5", None, None, D1)], shortage.STOCK_SCHEMA)
    assert answer() == [("o2", "S", "b"), ("o4", "S", "a")]
    assert answer() == [("o2", "S", "b"), ("o4", "S", "a")]


def test_named_query_reads_all_dates(spark):
    root = os.path.join(data_dir(), "sf0.001")
    dates = read_table(spark, root, "store_orders").select("order_date").distinct().count()
    assert named.distinct_by_date_range(spark, root).count() == dates * (dates + 1) // 2


def test_rewritten_files_are_compressed(spark, scratch_dir):
    _write_zone(spark, f"{scratch_dir}/zone", [("o", "S", "a", 1, None, D1)])
    compaction.compact_zone(spark, f"{scratch_dir}/zone", f"{scratch_dir}/target")
    files = [r["file"] for r in compaction.read_zone(spark, f"{scratch_dir}/zone", f"{scratch_dir}/target").collect()]
    assert files and all(f.endswith(".json.gz") for f in files)


def test_lines_are_dealt_to_tasks_before_their_stock_is_looked_up(spark, scratch_dir):
    plan = shortage.orders_without_stock(spark, f"{scratch_dir}/nothing")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("RepartitionByExpression")
