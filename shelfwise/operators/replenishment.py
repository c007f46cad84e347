"""From demand, stock and catalog to order decisions and priced order lines.

All inputs are keyed by ``sku_id`` and the joins are equi-joins on it.  The
demand aggregate already leaves its result hash-partitioned by ``sku_id``, so
the catalog and stock joins reuse that partitioning; adaptive execution turns
any side that proves small at run time into a broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import as_date, as_timestamp, net_demand, order_quantity, uuid_from
from shelfwise.operators.catalog import one_supplier_per_sku, primary_supplier_catalog
from shelfwise.operators.demand import daily_demand, demand_by_date
from shelfwise.operators.stock import stock_for_skus

FORMULA = "max(0, demand + safety_stock - available_stock)"

ORDER_LINE_COLUMNS = [
    "order_id",
    "order_date",
    "supplier_id",
    "supplier_name",
    "sku_id",
    "product_name",
    "demand",
    "available_stock",
    "reserved_stock",
    "safety_stock",
    "net_demand",
    "order_quantity",
    "pack_size",
    "unit_price",
    "total_price",
    "lead_time_days",
    "calculated_at",
    "calculation_details",
]


def replenishment_inputs(
    demand: DataFrame,
    catalog: DataFrame,
    stock: DataFrame,
    safety_stock: DataFrame | None,
    dates,
) -> DataFrame:
    """Every demanded (date, SKU) with resolved stock and its catalog row.

    ``demand`` has ``order_date``, ``sku_id`` and ``total_demand``;
    ``catalog`` is one row per SKU; ``stock`` is the raw snapshot table,
    read for ``dates`` only (one date or an inclusive range), each date
    using its own snapshot.  ``evaluated`` marks SKUs with a catalog row.
    Net demand and the order quantity are computed here, once, for order
    lines, decisions, the audit and the exceptions alike.  Every input is
    aggregated by its key before the joins.
    """
    d = demand.select("order_date", "sku_id", F.col("total_demand").alias("demand"))
    out = stock_for_skus(d, stock, safety_stock, dates).join(catalog, "sku_id", "left")
    net = net_demand(F.col("demand"), F.col("available_stock"), F.col("reserved_stock"), F.col("safety_stock"))
    evaluated = F.col("supplier_id").isNotNull()
    return (
        out.withColumn("evaluated", evaluated)
        .withColumn("free_stock", F.col("available_stock") - F.col("reserved_stock"))
        .withColumn("net_demand", net)
        .withColumn("needs_order", evaluated & (F.col("net_demand") > 0))
        .withColumn(
            "order_quantity",
            F.when(evaluated, order_quantity(F.col("net_demand"), F.col("pack_size"), F.col("min_order_quantity"))),
        )
    )


def range_inputs(
    orders: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    links: DataFrame,
    suppliers: DataFrame,
    safety_stock: DataFrame | None,
    first: str | _dt.date,
    last: str | _dt.date,
) -> DataFrame:
    """Replenishment inputs of every date in an inclusive range, in one plan.

    Each date uses only its own order and stock rows and the same master
    data; the result equals the union of single-day inputs.
    """
    catalog = one_supplier_per_sku(primary_supplier_catalog(products, links, suppliers))
    return replenishment_inputs(demand_by_date(orders, first, last), catalog, stock, safety_stock, (first, last))


def daily_inputs(
    orders: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    links: DataFrame,
    suppliers: DataFrame,
    safety_stock: DataFrame | None,
    date: str | _dt.date,
) -> DataFrame:
    """Replenishment inputs of one date straight from the raw tables."""
    catalog = one_supplier_per_sku(primary_supplier_catalog(products, links, suppliers))
    demand = daily_demand(orders, date).withColumn("order_date", as_date(date))
    return replenishment_inputs(demand, catalog, stock, safety_stock, date)


def calculation_details() -> F.Column:
    """The explanation of a line: formula, operands and the worked equation.

    Its ``available_stock`` is free stock (net of reservations) while the
    line itself carries gross stock.
    """
    return F.struct(
        F.lit(FORMULA).alias("formula"),
        F.col("demand").alias("demand"),
        F.col("safety_stock").alias("safety_stock"),
        F.col("free_stock").alias("available_stock"),
        F.format_string("max(0, %d + %d - %d) = %d", "demand", "safety_stock", "free_stock", "net_demand").alias(
            "calculation"
        ),
    )


def order_lines(inputs: DataFrame, run_ts: str | _dt.datetime) -> DataFrame:
    """One priced purchase-order line per evaluated (date, SKU) with positive net demand.

    ``order_id`` is derived from (date, supplier, SKU) only, so retries and
    reruns produce the same ids.
    """
    day = F.col("order_date")
    return (
        inputs.where(F.col("evaluated") & F.col("needs_order"))
        .select(
            uuid_from(day, F.col("supplier_id"), F.col("sku_id")).alias("order_id"),
            "order_date",
            "supplier_id",
            "supplier_name",
            "sku_id",
            "product_name",
            "demand",
            "available_stock",
            "reserved_stock",
            "safety_stock",
            "net_demand",
            "order_quantity",
            "pack_size",
            "unit_price",
            (F.col("unit_price") * F.col("order_quantity")).cast("decimal(18,2)").alias("total_price"),
            "lead_time_days",
            as_timestamp(run_ts).alias("calculated_at"),
            calculation_details().alias("calculation_details"),
        )
    )


def replenishment_decisions(inputs: DataFrame) -> DataFrame:
    """Per evaluated SKU: the inputs and whether it needs an order."""
    return inputs.where(F.col("evaluated")).select(
        "sku_id",
        "supplier_id",
        "demand",
        "available_stock",
        "reserved_stock",
        "free_stock",
        "safety_stock",
        "net_demand",
        "needs_order",
        "order_quantity",
        "stock_defaulted",
    )


def decision_counts(decisions: DataFrame, date: str | _dt.date) -> DataFrame:
    """How many evaluated SKUs need an order and how many do not (one row)."""
    return decisions.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if("needs_order").alias("to_order"),
    ).select(
        as_date(date).alias("order_date"),
        "evaluated",
        "to_order",
        (F.col("evaluated") - F.col("to_order")).alias("not_to_order"),
    )
