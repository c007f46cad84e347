"""The daily replenishment job, its rerun and a backfill over a range of dates.

One code path serves all three.  The replenishment inputs of the requested
dates are computed in one plan (each date from its own order and stock rows)
and staged once in the shared folder; every output is then derived from the
staged rows, so the order scan runs once however many sinks there are.
Each date's outputs are replaced as a whole, under a per-date lock, and a
marker records the finished date so an interrupted backfill resumes where it
stopped.  Executor loss only retries tasks; driver loss is handled by
rerunning, which is idempotent.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import as_date
from shelfwise.operators import audit, catalog, exceptions, replenishment, summary
from shelfwise.sinks import supplier_files
from shelfwise.sinks.storage import date_lock, exists, read_marker, remove_own, write_marker
from shelfwise.sinks.tables import merge_date, read_partitioned, replace_date, seed, stage
from shelfwise.tables import Tables

log = logging.getLogger(__name__)

SUPPLIER_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("order_date", T.DateType()),
    ]
)
DEMAND_CALCULATIONS_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("total_demand", T.LongType()),
        T.StructField("available_stock", T.LongType()),
        T.StructField("net_demand", T.LongType()),
        T.StructField("final_order_quantity", T.LongType()),
        T.StructField("calculated_at", T.TimestampNTZType()),
        T.StructField("net_demand_after_reserved", T.LongType()),
        T.StructField("calculation_date", T.DateType()),
    ]
)
SUPPLIER_ORDER_COLUMNS = ["order_date", "supplier_id", "order_id", "sku_id", "quantity", "status", "generated_at"]
DEMAND_CALCULATION_COLUMNS = [
    "calculation_date",
    "sku_id",
    "total_demand",
    "available_stock",
    "net_demand",
    "net_demand_after_reserved",
    "final_order_quantity",
    "calculated_at",
]


class NoDemandError(RuntimeError):
    """The date has no SKU with positive demand."""


class EmptyCatalogError(RuntimeError):
    """No product has a usable primary supplier."""


@dataclass
class ResultStore:
    """The job's outputs, all under one root folder.

    ``supplier_orders``, ``demand_calculations``, ``exceptions``,
    ``order_lines`` and ``run_summaries`` are tables partitioned by date;
    ``supplier_json`` and ``supplier_csv`` hold the published files;
    ``_runs`` holds locks and finished-date markers.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def seed_history(self, placed: DataFrame | None, history: DataFrame | None) -> None:
        """Start the stored tables from results kept elsewhere, if not started yet."""
        if placed is not None:
            seed(
                placed.select(*[F.col(f.name).cast(f.dataType) for f in SUPPLIER_ORDERS_SCHEMA.fields]),
                self.path("supplier_orders"),
                "order_date",
            )
        if history is not None:
            h = history.withColumn("net_demand_after_reserved", F.lit(None).cast("bigint"))
            seed(
                h.select(*[F.col(f.name).cast(f.dataType) for f in DEMAND_CALCULATIONS_SCHEMA.fields]),
                self.path("demand_calculations"),
                "calculation_date",
            )

    def supplier_orders(self) -> DataFrame:
        return read_partitioned(self.spark, self.path("supplier_orders"), SUPPLIER_ORDERS_SCHEMA).select(
            *SUPPLIER_ORDER_COLUMNS
        )

    def demand_calculations(self) -> DataFrame:
        return read_partitioned(self.spark, self.path("demand_calculations"), DEMAND_CALCULATIONS_SCHEMA).select(
            *DEMAND_CALCULATION_COLUMNS
        )

    def order_lines(self, first, last=None) -> DataFrame:
        lines = self.spark.read.option("basePath", self.path("order_lines")).parquet(self.path("order_lines"))
        last = last or first
        return lines.where((F.col("order_date") >= as_date(first)) & (F.col("order_date") <= as_date(last))).select(
            *replenishment.ORDER_LINE_COLUMNS
        )

    def is_done(self, date) -> bool:
        """Whether the last run of the date finished; a run that stopped half way counts as none."""
        return (read_marker(self.spark, self.done_path(date)) or "").startswith("finished")

    def done_path(self, date) -> str:
        return self.path(f"_runs/done/date={date}")


def supplier_order_rows(lines: DataFrame, run_ts) -> DataFrame:
    """Order lines as stored supplier orders with status GENERATED."""
    return lines.select(
        "order_date",
        "supplier_id",
        "order_id",
        "sku_id",
        F.col("order_quantity").alias("quantity"),
        F.lit("GENERATED").alias("status"),
        F.lit(str(run_ts)).cast("timestamp_ntz").alias("generated_at"),
    )


def _dates(first, last) -> list[str]:
    a, b = _dt.date.fromisoformat(str(first)), _dt.date.fromisoformat(str(last))
    return [str(a + _dt.timedelta(days=i)) for i in range((b - a).days + 1)]


def _publish(store: ResultStore, staged: DataFrame, date: str, run_ts, stored_orders: str) -> None:
    """Write every output of one date from the staged inputs.

    The order lines are written first; the other outputs only read them or
    the staged inputs and go to disjoint folders, so they are written side
    by side.  The date's marker says from the first write on that the run has
    started, and at the end that it finished.
    """
    spark = store.spark
    day_inputs = staged.where(F.col("order_date") == as_date(date))
    lines = replenishment.order_lines(day_inputs, run_ts)
    with date_lock(spark, store.path("_runs/locks"), date):
        write_marker(spark, store.done_path(date), f"started {run_ts}")
        replace_date(lines, store.path("order_lines"), "order_date", date)
        written = store.order_lines(date)

        def orders_table() -> None:
            new_orders = supplier_order_rows(written, run_ts)
            if stored_orders == "merge":
                merge_date(new_orders, store.path("supplier_orders"), "order_date", date,
                           ["order_date", "supplier_id", "sku_id"], SUPPLIER_ORDERS_SCHEMA)
            else:
                replace_date(new_orders.select(*[f.name for f in SUPPLIER_ORDERS_SCHEMA.fields]),
                             store.path("supplier_orders"), "order_date", date)

        steps = [
            lambda: supplier_files.write_supplier_json(written, store.path("supplier_json"), date, run_ts),
            lambda: supplier_files.write_supplier_csv(written, store.path("supplier_csv"), date),
            orders_table,
            lambda: replace_date(
                audit.demand_audit(day_inputs, run_ts).select(*[f.name for f in DEMAND_CALCULATIONS_SCHEMA.fields]),
                store.path("demand_calculations"), "calculation_date", date,
            ),
            lambda: replace_date(exceptions.replenishment_exceptions(day_inputs, run_ts), store.path("exceptions"), "date", date),
            lambda: replace_date(summary.run_summary(written, date), store.path("run_summaries"), "order_date", date),
        ]
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for f in [pool.submit(step) for step in steps]:
                f.result()
        write_marker(spark, store.done_path(date), f"finished {run_ts}")


def run_range(
    tables: Tables,
    store: ResultStore,
    first: str | _dt.date,
    last: str | _dt.date,
    run_ts: str | _dt.datetime,
    resume: bool = True,
    fail_without_demand: bool = False,
    stored_orders: str = "replace",
    parallel_dates: int = 4,
) -> list[str]:
    """Replenish every date of an inclusive range; returns the dates written.

    With ``resume`` dates already finished are skipped, so a stopped backfill
    continues from its first unfinished date.  Dates without positive demand
    are skipped, or fail the run when ``fail_without_demand``.  Up to
    ``parallel_dates`` dates are published at once (their outputs are
    disjoint and each holds its own lock); Spark runs their jobs side by side.
    """
    spark = tables.spark
    todo = [d for d in _dates(first, last) if not (resume and store.is_done(d))]
    if not todo:
        return []
    cat = catalog.one_supplier_per_sku(
        catalog.primary_supplier_catalog(tables.products, tables.product_supplier, tables.suppliers)
    )
    if cat.isEmpty():
        raise EmptyCatalogError("the primary-supplier catalog is empty")
    inputs = replenishment.range_inputs(
        tables.store_orders, tables.stock_snapshots, tables.products, tables.product_supplier, tables.suppliers,
        tables.safety_stock, todo[0], todo[-1],
    ).where(F.col("order_date").isin(*[as_date(d) for d in todo]))
    staged, staged_path = stage(inputs, "replenishment-inputs")
    try:
        with_demand = {str(r["order_date"]) for r in staged.select("order_date").distinct().collect()}
        missing = [d for d in todo if d not in with_demand]
        if missing and fail_without_demand:
            raise NoDemandError(f"no SKU has positive demand on {', '.join(missing)}")
        for d in missing:
            log.warning("no positive demand on %s; date skipped", d)
        written = [d for d in todo if d in with_demand]
        with ThreadPoolExecutor(max_workers=max(1, parallel_dates)) as pool:
            for d, _ in zip(written, pool.map(lambda day: _publish(store, staged, day, run_ts, stored_orders), written)):
                log.info("published %s", d)
        return written
    finally:
        remove_own(spark, staged_path)


def run_daily(
    tables: Tables, store: ResultStore, date: str | _dt.date, run_ts: str | _dt.datetime, stored_orders: str = "replace"
) -> DataFrame:
    """The full daily run for one date; returns the date's order lines.

    Fails when the date has no positive demand or the catalog is empty.
    Succeeds with no lines when stock covers all demand (the audit is still
    written).  A repeated or restarted run replaces the date's outputs and
    leaves other dates untouched.
    """
    run_range(tables, store, date, date, run_ts, resume=False, fail_without_demand=True, stored_orders=stored_orders)
    report = store.spark.read.option("basePath", store.path("run_summaries")).parquet(store.path("run_summaries"))
    row = report.where(F.col("order_date") == as_date(date)).first()
    if row is not None:
        log.info("run %s: %s lines, %s suppliers, total %s, %s files", date, row["lines"], row["suppliers"],
                 row["total_value"], row["files"])
    return store.order_lines(date)


def backfill(tables: Tables, store: ResultStore, first, last, run_ts, resume: bool = True) -> DataFrame:
    """Run every date of a range; returns all order lines of the range."""
    run_range(tables, store, first, last, run_ts, resume=resume)
    if not exists(tables.spark, store.path("order_lines")):
        inputs = replenishment.daily_inputs(
            tables.store_orders, tables.stock_snapshots, tables.products, tables.product_supplier,
            tables.suppliers, tables.safety_stock, first,
        )
        return replenishment.order_lines(inputs, run_ts).limit(0)
    return store.order_lines(first, last)


def upsert_supplier_orders(store: ResultStore, lines: DataFrame, date, run_ts) -> DataFrame:
    """Merge a date's order lines into the stored supplier orders by (date, supplier, SKU)."""
    with date_lock(store.spark, store.path("_runs/locks"), str(date)):
        merge_date(supplier_order_rows(lines, run_ts), store.path("supplier_orders"), "order_date", date,
                   ["order_date", "supplier_id", "sku_id"], SUPPLIER_ORDERS_SCHEMA)
    return store.supplier_orders()


def upsert_demand_calculations(store: ResultStore, audit_rows: DataFrame, date) -> DataFrame:
    """Merge a date's demand audit into the stored demand calculations by (date, SKU)."""
    with date_lock(store.spark, store.path("_runs/locks"), str(date)):
        merge_date(audit_rows, store.path("demand_calculations"), "calculation_date", date,
                   ["calculation_date", "sku_id"], DEMAND_CALCULATIONS_SCHEMA)
    return store.demand_calculations()
