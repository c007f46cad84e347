"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``), applies the documented defaults and returns a
lazy DataFrame.  They are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import assortment, audit, availability, budget, catalog, checks, demand, exceptions, forecast, history, orders, outlook, profile, replenishment, reports, sketches, stock, summary
from shelfwise.plans import daily, ingest, profiling, raw_day, verify
from shelfwise.sources import raw_orders
from shelfwise.sources import stock_files as raw_stock
from shelfwise.session import new_work_dir
from shelfwise.sinks import supplier_files
from shelfwise.sinks.storage import exists
from shelfwise.sinks.tables import replace_date
from shelfwise.streaming import demand as streaming_demand
from shelfwise.streaming import shortage
from shelfwise.streaming import ingest as streaming_ingest
from shelfwise.streaming import stock as streaming_stock
from shelfwise.tables import DEMAND_HISTORY, INPUT_TABLES, PLACED_ORDERS, Tables, read_table, table_path

# The range a backfill covers unless told otherwise.
BACKFILL_FIRST = "2025-11-26"
BACKFILL_LAST = "2025-12-08"
# The day the reports and the daily run look at unless told otherwise.
DEFAULT_DATE = "2025-12-02"
# A day that the stored result tables already hold, for merges and reruns.
STORED_DATE = "2025-11-28"
# A day for reading stored results back.
READ_BACK_DATE = "2025-11-30"
DEFAULT_STORE = "ST00000"
# The day the raw upload files are for.
UPLOAD_DATE = "2025-12-09"


def run_timestamp(date: str) -> str:
    """The run timestamp used when none is given: 06:00 on the run's day."""
    return f"{date} 06:00:00"


def _inputs(t: Tables, date: str) -> DataFrame:
    return replenishment.daily_inputs(
        t.store_orders, t.stock_snapshots, t.products, t.product_supplier, t.suppliers, t.safety_stock, date
    )


def daily_demand(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return demand.daily_demand(Tables(spark, root).store_orders, date)


def daily_demand_all_dates(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_demand_all_dates(Tables(spark, root).store_orders)


def stock_per_sku_sum(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    t = Tables(spark, root)
    return stock.stock_per_sku_sum(t.stock_snapshots, t.safety_stock, date)


def stock_per_sku_last(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return stock.stock_per_sku_last(Tables(spark, root).stock_snapshots, date)


def stock_snapshot_day(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return stock.stock_snapshot_day(Tables(spark, root).stock_snapshots, date)


def stock_clean(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_clean(Tables(spark, root).stock_snapshots)


def read_stock_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return stock.read_stock_snapshots(Tables(spark, root).stock_snapshots)


def primary_supplier_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.primary_supplier_catalog(t.products, t.product_supplier, t.suppliers)


def one_supplier_per_sku(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.one_supplier_per_sku(catalog.primary_supplier_catalog(t.products, t.product_supplier, t.suppliers))


def primary_supplier_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return catalog.primary_supplier_report(t.products, t.product_supplier, t.suppliers, n)


def order_lines(spark: SparkSession, root: str, date: str = DEFAULT_DATE, run_ts: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return replenishment.order_lines(_inputs(t, date), run_ts or run_timestamp(date))


def replenishment_decisions(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return replenishment.replenishment_decisions(_inputs(Tables(spark, root), date))


def decision_counts(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    decisions = replenishment.replenishment_decisions(_inputs(Tables(spark, root), date))
    return replenishment.decision_counts(decisions, date)


def demand_audit(spark: SparkSession, root: str, date: str = DEFAULT_DATE, run_ts: str | None = None) -> DataFrame:
    return audit.demand_audit(_inputs(Tables(spark, root), date), run_ts or run_timestamp(date))


def demand_audit_top(
    spark: SparkSession, root: str, date: str = DEFAULT_DATE, run_ts: str | None = None, n: int = 200
) -> DataFrame:
    return audit.demand_audit_top(demand_audit(spark, root, date, run_ts), n)


def demand_audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.demand_audit_reconciliation(t.demand_history, t.store_orders)


def replenishment_exceptions(spark: SparkSession, root: str, date: str = DEFAULT_DATE, run_ts: str | None = None) -> DataFrame:
    return exceptions.replenishment_exceptions(_inputs(Tables(spark, root), date), run_ts or run_timestamp(date))


def run_summary(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return summary.run_summary(order_lines(spark, root, date), date)


def top_products_of_day(spark: SparkSession, root: str, date: str = DEFAULT_DATE, n: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_products_of_day(t.store_orders, t.products, date, n)


def top_skus_by_store(spark: SparkSession, root: str, date: str = DEFAULT_DATE, n: int = 10) -> DataFrame:
    return reports.top_skus_by_store(Tables(spark, root).store_orders, date, n)


def stock_by_category(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    t = Tables(spark, root)
    return reports.stock_by_category(t.stock_snapshots, t.products, date)


def table_preview(spark: SparkSession, root: str, table: str = "products", n: int = 5, columns: list[str] | None = None) -> DataFrame:
    return reports.table_preview(getattr(Tables(spark, root), table), n, columns)


def table_counts(spark: SparkSession, root: str, date: str = DEFAULT_DATE, store_id: str = DEFAULT_STORE) -> DataFrame:
    t = Tables(spark, root)
    return reports.table_counts(
        t.store_orders, t.stock_snapshots, t.products, t.suppliers, t.product_supplier, t.safety_stock, date, store_id
    )


def warehouse_stock_profile(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return profile.warehouse_stock_profile(Tables(spark, root).stock_snapshots, date)


def product_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.product_profile(Tables(spark, root).products)


def pack_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.pack_size_distribution(Tables(spark, root).products)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.table_shape({name: getattr(t, name) for name in INPUT_TABLES})


def approx_distinct_skus_per_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_skus_per_warehouse(Tables(spark, root).stock_snapshots)


def approx_top_skus(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return profile.approx_top_skus(Tables(spark, root).store_orders, n)


def orders_clean(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_clean(Tables(spark, root).store_orders)


def orders_for_store_day(spark: SparkSession, root: str, date: str = DEFAULT_DATE, store_id: str = DEFAULT_STORE) -> DataFrame:
    return orders.orders_for_store_day(Tables(spark, root).store_orders, date, store_id)


def order_line_quarantine(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Quarantined lines of the date, written to a quarantine table and read back."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "order-quarantine")
    replace_date(orders.order_line_quarantine(t.store_orders, t.products, date), out, "order_date", date)
    return spark.read.option("basePath", out).parquet(out).select(*orders.ORDER_COLUMNS, "reasons")


def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.late_order_lines(Tables(spark, root).store_orders)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.duplicate_order_lines(Tables(spark, root).store_orders)


def read_stored_orders(spark: SparkSession, root: str, date: str = READ_BACK_DATE) -> DataFrame:
    return history.read_stored_orders(Tables(spark, root).placed_orders, date)


def stored_order_count(spark: SparkSession, root: str, date: str = READ_BACK_DATE) -> DataFrame:
    return history.stored_order_count(Tables(spark, root).placed_orders, date)


def supplier_order_history(spark: SparkSession, root: str) -> DataFrame:
    return history.supplier_order_history(Tables(spark, root).placed_orders)


def order_change_set(spark: SparkSession, root: str, date: str = STORED_DATE) -> DataFrame:
    t = Tables(spark, root)
    return history.order_change_set(t.placed_orders, order_lines(spark, root, date), date)


def validate_json_lines(spark: SparkSession, root: str) -> DataFrame:
    return checks.validate_json_lines(Tables(spark, root).landing_files)


def raw_zone_inventory(spark: SparkSession, root: str) -> DataFrame:
    return checks.raw_zone_inventory(Tables(spark, root).landing_files)


def master_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.master_constraint_violations(t.products, t.suppliers, t.product_supplier, t.safety_stock)


def misaligned_stock_rows(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return checks.misaligned_stock_rows(Tables(spark, root).stock_snapshots, date)


def result_store_health(spark: SparkSession, root: str) -> DataFrame:
    stored = {"supplier_orders": PLACED_ORDERS, "demand_calculations": DEMAND_HISTORY}
    present = {name: read_table(spark, root, table) if exists(spark, table_path(root, table)) else None for name, table in stored.items()}
    return checks.result_store_health(spark, present)


def _new_store(spark: SparkSession, t: Tables) -> daily.ResultStore:
    """A new result store in the shared folder, started from the stored results of ``t``.

    The jobs below use it only when they are given no store; a given store is
    changed in place, and nothing of it is copied.
    """
    store = daily.ResultStore(spark, new_work_dir(spark, "replenishment-store"))
    store.seed_history(t.placed_orders, t.demand_history)
    return store


def daily_replenishment_run(spark: SparkSession, root: str, date: str = DEFAULT_DATE, run_ts: str | None = None, store: daily.ResultStore | None = None) -> DataFrame:
    t = Tables(spark, root)
    return daily.run_daily(t, store or _new_store(spark, t), date, run_ts or run_timestamp(date))


def rerun_replenishment_day(spark: SparkSession, root: str, date: str = STORED_DATE, run_ts: str | None = None, store: daily.ResultStore | None = None) -> DataFrame:
    t = Tables(spark, root)
    store = store or _new_store(spark, t)
    daily.run_daily(t, store, date, run_ts or run_timestamp(date))
    return store.supplier_orders()


BACKFILL_COLUMNS = [
    "order_id", "order_date", "supplier_id", "sku_id", "demand", "available_stock", "reserved_stock",
    "safety_stock", "net_demand", "order_quantity", "unit_price", "total_price", "calculated_at",
]


def backfill_replenishment_range(
    spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST, run_ts: str | None = None,
    store: daily.ResultStore | None = None,
) -> DataFrame:
    t = Tables(spark, root)
    return daily.backfill(t, store or _new_store(spark, t), first, last, run_ts or run_timestamp(first)).select(*BACKFILL_COLUMNS)


def upsert_supplier_orders(spark: SparkSession, root: str, date: str = STORED_DATE, run_ts: str | None = None, store: daily.ResultStore | None = None) -> DataFrame:
    t = Tables(spark, root)
    ts = run_ts or run_timestamp(date)
    lines = replenishment.order_lines(_inputs(t, date), ts)
    return daily.upsert_supplier_orders(store or _new_store(spark, t), lines, date, ts)


def upsert_demand_calculations(spark: SparkSession, root: str, date: str = STORED_DATE, run_ts: str | None = None, store: daily.ResultStore | None = None) -> DataFrame:
    t = Tables(spark, root)
    rows = audit.demand_audit(_inputs(t, date), run_ts or run_timestamp(date))
    return daily.upsert_demand_calculations(store or _new_store(spark, t), rows, date)


def supplier_csv_files(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    out = new_work_dir(spark, "supplier-csv")
    supplier_files.write_supplier_csv(order_lines(spark, root, date), out, date)
    return supplier_files.read_supplier_csv(spark, out, date)


def read_order_json_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders.read_order_json_lines(Tables(spark, root).landing_files)


def read_order_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders.read_order_json_arrays(Tables(spark, root).landing_files)


def ingest_store_order_files(spark: SparkSession, root: str, date: str = UPLOAD_DATE) -> DataFrame:
    zone = new_work_dir(spark, "order-zone")
    return ingest.ingest_store_order_files(Tables(spark, root).landing_files, zone, date)


def streaming_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "streaming-demand")
    streaming_demand.update_running_demand(spark, table_path(root, "store_orders"), f"{work}/out", f"{work}/checkpoint")
    return streaming_demand.current_demand(spark, f"{work}/out").select("order_date", "sku_id", "total_demand", "order_count")


def streaming_stock_latest(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "streaming-stock")
    streaming_stock.update_latest_stock(spark, table_path(root, "stock_snapshots"), f"{work}/out", f"{work}/checkpoint")
    return streaming_stock.current_stock(spark, f"{work}/out")


def streaming_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "streaming-ingest")
    streaming_ingest.land_order_files(spark, table_path(root, "landing_files"), f"{work}/out", f"{work}/checkpoint")
    return streaming_ingest.landed_records(spark, f"{work}/out")


def profile_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    shapes = {name: getattr(t, name) for name in INPUT_TABLES}
    return profiling.profile_raw_zone(t.landing_files, t.store_orders, t.stock_snapshots, t.products, shapes)


def verify_ingest(spark: SparkSession, root: str, date: str = UPLOAD_DATE) -> DataFrame:
    t = Tables(spark, root)
    zone = new_work_dir(spark, "order-zone")
    ingest.ingest_store_order_files(t.landing_files, zone, date).collect()
    return verify.verify_ingest(spark, t.landing_files, zone, root, date)


def supplier_documents(spark: SparkSession, root: str, date: str = DEFAULT_DATE, run_ts: str | None = None) -> DataFrame:
    ts = run_ts or run_timestamp(date)
    return summary.supplier_documents(order_lines(spark, root, date, ts), ts)


def read_stock_files(spark: SparkSession, root: str) -> DataFrame:
    return raw_stock.read_stock_files(Tables(spark, root).stock_files)


def stock_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return raw_stock.stock_file_arrivals(t.stock_files, t.safety_stock)


def warehouse_stock_below_safety(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outlook.warehouse_stock_below_safety(t.stock_snapshots, t.safety_stock)


def stockout_before_delivery(spark: SparkSession, root: str, date: str = BACKFILL_LAST) -> DataFrame:
    t = Tables(spark, root)
    return outlook.stockout_before_delivery(
        t.store_orders, t.stock_snapshots, t.safety_stock, t.products, t.product_supplier, t.suppliers, date
    )


def supplier_lead_time_calendar(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outlook.supplier_lead_time_calendar(t.placed_orders, t.product_supplier)


def exception_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.exception_history(t.stored_exceptions, t.demand_history)


def daily_run_from_raw_files(spark: SparkSession, root: str, date: str = UPLOAD_DATE, run_ts: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    store = daily.ResultStore(spark, new_work_dir(spark, "raw-day"))
    return raw_day.run_from_files(t.landing_files, t.stock_files, t, store, date, run_ts or run_timestamp(date))


def abc_classes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assortment.abc_classes(t.store_orders, t.products)


def outlier_order_lines(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    return assortment.outlier_order_lines(Tables(spark, root).store_orders, factor)


def sales_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assortment.sales_with_subtotals(t.store_orders, t.products)


def skus_bought_together(spark: SparkSession, root: str, least_orders: int = 5) -> DataFrame:
    return assortment.skus_bought_together(Tables(spark, root).store_orders, least_orders)


def sku_corrections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assortment.sku_corrections(t.store_orders, t.products)


def stock_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability.stock_at_order_time(t.store_orders, t.stock_snapshots, t.safety_stock)


def understocked_periods(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability.understocked_periods(t.stock_snapshots, t.safety_stock, t.store_orders)


def warehouse_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability.warehouse_transfers(t.stock_snapshots, t.safety_stock)


def orders_within_budget(spark: SparkSession, root: str, date: str = DEFAULT_DATE, limit: Decimal | None = None) -> DataFrame:
    return budget.orders_within_budget(order_lines(spark, root, date), limit)


def sparse_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.sparse_demand_forecast(Tables(spark, root).store_orders)


def replenishment_backtest(spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    t = Tables(spark, root)
    return forecast.replenishment_backtest(
        t.store_orders, t.stock_snapshots, t.safety_stock, one_supplier_per_sku(spark, root), first, last
    )


def distinct_by_date_range(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(spark, "date-summaries")
    sketches.summarise_new_dates(Tables(spark, root).store_orders, store)
    return sketches.distinct_by_date_range(sketches.read_summaries(spark, store))


def streaming_orders_without_stock(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "streaming-shortage")
    shortage.land_orders_and_stock(spark, table_path(root, "store_orders"), table_path(root, "stock_snapshots"), f"{work}/out", f"{work}/checkpoint")
    return shortage.orders_without_stock(spark, f"{work}/out")
