"""Long and odd raw text, absent tables, and runs that stop half way."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.cells import whole_number
from shelfwise.functions.json import is_json_value
from shelfwise.operators import checks
from shelfwise.plans import daily
from shelfwise.sinks.storage import DateLockedError, date_lock, write_marker
from shelfwise.sources import raw_orders
from shelfwise.tables import Tables

FILES = "file_id long, path string, order_date date, store_id string, layout string, body string"


def test_json_strings_of_any_length(spark):
    long = "x" * 1_000_000
    texts = [f'{{"a":"{long}"}}', '{"a":"' + '\\n' * 100_000 + '"}', '{"a":"tab\there"}', '{"a":"b\\"c"}', "{'a':1}"]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(is_json_value(F.col("t"))).collect()]
    assert got == [True, True, False, True, False]


def test_a_blank_last_line_counts(spark):
    files = spark.createDataFrame([(1, "a", None, "s", "lines", '{"a":1}\n\n'), (2, "b", None, "s", "lines", '{"a":1}\n')], FILES)
    got = {r["file_id"]: (r["lines"], r["first_bad_line"]) for r in checks.validate_json_lines(files).collect()}
    assert got == {1: (2, 2), 2: (1, None)}


def test_arrays_hold_objects_only(spark):
    files = spark.createDataFrame([(1, "a", None, "s", "array", '["{x", {"order_id":"o"}]'), (2, "b", None, "s", "array", '[{"order_id":"o"}]')], FILES)
    assert [r["file_id"] for r in raw_orders.read_order_json_arrays(files).collect()] == [2]


def test_a_line_break_makes_a_cell_no_number(spark):
    got = spark.createDataFrame([("12\n",), (" 12 ",)], "c string").select(whole_number("c")).collect()
    assert [r[0] for r in got] == [None, 12]


def test_health_of_absent_and_malformed_tables(spark):
    odd = spark.range(3).withColumnRenamed("id", "sku_id")
    got = {r["table_name"]: tuple(r)[1:] for r in checks.result_store_health(spark, {"supplier_orders": None, "demand_calculations": odd}).collect()}
    assert got == {"supplier_orders": (False, False, None, False), "demand_calculations": (True, False, 3, False)}


def test_a_dead_run_loses_its_lock(spark, scratch_dir):
    write_marker(spark, f"{scratch_dir}/date=2025-12-01.lock", "a run that was killed")
    with pytest.raises(DateLockedError), date_lock(spark, scratch_dir, "2025-12-01"):
        pass
    os.utime(f"{scratch_dir}/date=2025-12-01.lock", (0, 0))
    with date_lock(spark, scratch_dir, "2025-12-01", settle_s=0.1):
        with pytest.raises(DateLockedError), date_lock(spark, scratch_dir, "2025-12-01"):
            pass
    assert not os.path.exists(f"{scratch_dir}/date=2025-12-01.lock")


def test_backfill_repeats_a_date_whose_rerun_stopped(spark, scratch_dir, monkeypatch):
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    store, date, run_ts = daily.ResultStore(spark, scratch_dir), "2025-12-02", "2025-12-02 06:00:00"
    daily.run_daily(tables, store, date, run_ts)
    whole = store.supplier_orders().collect()
    assert store.is_done(date)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(daily.supplier_files, "write_supplier_json", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            daily.run_daily(tables, store, date, run_ts)
    assert not store.is_done(date)
    daily.backfill(tables, store, date, date, run_ts)
    assert store.is_done(date)
    assert sorted(store.supplier_orders().collect()) == sorted(whole)
