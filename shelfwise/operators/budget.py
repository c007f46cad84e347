"""Which purchase-order lines a limited budget pays for."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.running import with_running_totals


def orders_within_budget(lines: DataFrame, budget: Decimal | None = None) -> DataFrame:
    """Priced order lines, those nearest to running out first, with the money spent up to each.

    ``cover`` is the share of the day's demand that free stock meets.  A line
    is funded while the running total stays within the budget, by default half
    of what all lines cost.  Lines without a price are left out.
    """
    cover = ((F.col("available_stock") - F.col("reserved_stock")) / F.col("demand")).cast("double")
    priced = lines.where("total_price is not null").select("sku_id", "supplier_id", cover.alias("cover"), "total_price")
    ranked = with_running_totals(priced, [F.asc("cover"), F.asc("sku_id")], {"running_total": "total_price"})
    spent = F.col("running_total")
    if budget is None:
        ranked = ranked.join(F.broadcast(ranked.agg(F.max("running_total").alias("whole"))))
    funded = 2 * spent <= F.col("whole") if budget is None else spent <= F.lit(budget)
    return ranked.select("sku_id", "supplier_id", "cover", "position", "total_price", spent.cast("decimal(28,2)").alias("running_total"), funded.alias("funded"))
