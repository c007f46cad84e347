"""What sells, what sells together, and what order lines get wrong: reports over all order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.running import with_running_totals
from shelfwise.operators.spread import ROWS_PER_TASK
from shelfwise.sinks.tables import stage

MOST_EDITS = 2


def abc_classes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs by descending value sold: A up to 80% of all value, B up to 95%, C beyond.

    A SKU's class depends on the value of the SKUs before it, so the first is
    always A.  SKUs without a price or without a positive value are left out.
    """
    units = orders.where("sku_id is not null").groupBy("sku_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    valued = products.select("sku_id", "unit_price").join(units, "sku_id").withColumn("value", (F.col("units") * F.col("unit_price")).cast("decimal(31,2)"))
    ranked = with_running_totals(valued.where("value > 0"), [F.desc("value"), F.asc("sku_id")], {"running": "value"})
    total = ranked.agg(F.max("running").alias("total"))
    before = F.col("running") - F.col("value")
    share = F.when(100 * before < 80 * F.col("total"), "A").when(100 * before < 95 * F.col("total"), "B").otherwise("C")
    return ranked.join(F.broadcast(total)).select("sku_id", "units", "value", before.cast("decimal(38,2)").alias("value_before"), share.alias("abc_class"))


def outlier_order_lines(orders: DataFrame, factor: float) -> DataFrame:
    """Order lines above ``factor`` times the median quantity of their SKU.

    Medians are exact; a SKU costs each task one counter per quantity that
    occurs.  No median is below 1, so most lines are left out where they are
    read, before the join.
    """
    lines = orders.where("sku_id != '' and quantity > 0")
    usual = lines.groupBy("sku_id").agg(F.median("quantity").alias("usual_quantity"))
    return (
        lines.where(F.col("quantity") > factor * F.lit(1.0))
        .join(usual, "sku_id")
        .where(F.col("quantity") > factor * F.col("usual_quantity"))
        .select("order_id", "store_id", "sku_id", "order_date", "quantity", "usual_quantity")
    )


def sales_with_subtotals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, value and distinct orders per store, category and date, and for every subset of these columns.

    All lines of an order are in one task, which sums them for each of the eight
    groupings.  So an order counts once per group without another shuffle, and
    only the sums of the groups are sent on.
    """
    amount = F.coalesce(F.col("quantity").cast("bigint") * F.col("unit_price"), F.lit(0)).cast("decimal(31,2)")
    priced = orders.join(products.select("sku_id", "category", "unit_price").hint("shuffle_hash"), "sku_id")
    lines = priced.select("order_id", "store_id", "category", "order_date", F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("units"), amount.alias("sales"))
    tasks = max(1, -(-orders.count() // (ROWS_PER_TASK // 2)))
    keys = {"store_id": "all_stores", "category": "all_categories", "order_date": "all_dates"}
    sums = [F.sum("units").alias("units"), F.sum("sales").cast("decimal(31,2)").alias("sales")]
    by_order = lines.repartition(tasks, "order_id").groupBy("order_id", *keys).agg(*sums)
    grouped = by_order.withColumn("grouping", F.explode(F.array(*map(F.lit, range(2 ** len(keys))))))
    grouped = grouped.withColumns({name: F.col("grouping").bitwiseAND(1 << k) != 0 for k, name in enumerate(keys.values())})
    grouped = grouped.withColumns({k: F.when(~F.col(name), F.col(k)) for k, name in keys.items()})
    once = grouped.groupBy("order_id", *keys, *keys.values()).agg(*sums)
    return once.groupBy(*keys, *keys.values()).agg(*sums, F.count("order_id").alias("orders")).where("orders > 0")


def skus_bought_together(orders: DataFrame, least_orders: int) -> DataFrame:
    """Pairs of SKUs that share at least ``least_orders`` orders, and more than chance would have it.

    A SKU in fewer orders cannot be in such a pair and is dropped before any
    pair is formed; pairs are counted in the tasks that form them.
    """
    held = orders.where("quantity > 0 and sku_id != ''").select("order_id", "sku_id").distinct()
    total = held.agg(F.count_distinct("order_id").alias("total"))
    counts = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = held.join(counts.where(F.col("orders") >= least_orders).select("sku_id"), "sku_id")
    first, second = (frequent.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = first.join(second, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    sized = pairs.where(F.col("pair_orders") >= least_orders)
    for side in ("a", "b"):
        sized = sized.join(counts.select(F.col("sku_id").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    shared, chance = (F.col(x).cast("decimal(19,0)") * F.col(y) for x, y in (("pair_orders", "total"), ("orders_a", "orders_b")))
    return sized.join(F.broadcast(total)).where(shared > chance).select(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b", (shared.cast("double") / chance.cast("double")).alias("lift")
    )


def _shortened(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))


def _with_traces(texts: DataFrame, edits: int) -> DataFrame:
    """One row per text ``plain`` and hash of what is left of it without up to ``edits`` characters."""
    shorter = left = F.array("plain")
    for _ in range(edits):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, _shortened)))
        left = F.concat(left, shorter)
    return texts.select("plain", F.explode(F.transform(left, lambda x: F.xxhash64(x))).alias("trace"))


def _close(sought: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """(plain, near, distance) for texts of the two sides up to ``edits`` apart."""
    # One text has many traces, so neither side is small, however small its table is.
    near = _with_traces(known, edits).withColumnRenamed("plain", "near")
    met = _with_traces(sought, edits).hint("merge").join(near, "trace").select("plain", "near").distinct()
    return met.withColumn("distance", F.levenshtein("plain", "near", edits)).where("distance >= 0")


def sku_corrections(orders: DataFrame, products: DataFrame) -> DataFrame:
    """For each SKU id that no product has: the nearest product ids, up to two edits away.

    Two texts within two edits are equal once up to two characters are taken
    out of each.  So ids meet by what is left of them, not all with all, and the
    exact distance decides.  Ids that equal a product id but for case and spaces
    are found first, then those one edit away, and only the rest are compared at
    two edits, where ids have by far the most neighbours.  An id longer than
    every product id by more than two characters has no match and is not looked up.
    """
    plain = F.upper(F.trim("sku_id"))
    sold = (
        orders.where("sku_id != ''")
        .groupBy("sku_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("units"))
    )
    # Stored first, or Spark would look up every order line and not every id.
    counted, _ = stage(sold, "sold-skus")
    unknown = counted.hint("merge").join(products.select("sku_id").distinct(), "sku_id", "left_anti").withColumn("plain", plain)
    known = products.select("sku_id", plain.alias("plain"))
    longest = known.agg(F.max(F.length("plain")).alias("longest"))
    sought = unknown.select("plain").distinct().join(F.broadcast(longest)).where(F.length("plain") <= F.col("longest") + MOST_EDITS).select("plain")
    close = None
    for edits in range(MOST_EDITS + 1):
        found, _ = stage(_close(sought, known.select("plain").distinct(), edits), "near-skus")
        sought = sought.hint("merge").join(found, "plain", "left_anti")
        close = found if close is None else close.union(found)
    nearest = (
        close.hint("merge")
        .join(known.select(F.col("plain").alias("near"), F.col("sku_id").alias("product")), "near")
        .groupBy("plain", "distance")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("product").alias("product"))
        .groupBy("plain")
        .agg(F.min(F.struct("distance", "candidates", "product")).alias("best"))
    )
    return unknown.hint("merge").join(nearest, "plain", "left").select(
        "sku_id", "best.distance", F.coalesce("best.candidates", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.product")).alias("suggestion"), "lines", "units",
    )
