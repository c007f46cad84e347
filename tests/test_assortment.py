"""Reports over all order lines: corrected SKU ids, and tasks of even size."""

import itertools
import random

from shelfwise.operators import assortment
from shelfwise.operators.orders import duplicate_order_lines
from shelfwise.operators.spread import spread


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_corrections_match_a_comparison_of_all_ids(spark):
    rng = random.Random(4)
    ids = ["".join(x) for x in itertools.product("AB1", repeat=4)]
    known = [*rng.sample(ids, 12), "SKU1", " sku1", "A", ""]
    sold = [*ids[::3], *[x[:2] for x in ids[::7]], "sku1 ", "SKU12", "KU123", "SKU9999999", "ü", "", None, *[x + "QQ" for x in ids[::5]]]
    orders = spark.createDataFrame([(x, k) for k, x in enumerate(sold)], "sku_id string, quantity int")
    wanted = set()
    for sku in {x for x in sold if x and x not in known}:
        near = [(edits(sku.strip(" ").upper(), p.strip(" ").upper()), p) for p in known]
        least = min(near)[0]
        same = [p for d, p in near if d == least] if least <= 2 else []
        units = [k for k, x in enumerate(sold) if x == sku]
        wanted.add((sku, least if same else None, len(same), same[0] if len(same) == 1 else None, len(units), sum(units)))
    got = [tuple(r) for r in assortment.sku_corrections(orders, spark.createDataFrame([(x,) for x in known], "sku_id string")).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_ids_are_not_broadcast_with_all_their_traces(spark, scratch_dir):
    """A small table of ids has many traces, which the size of the table does not show."""
    spark.range(50).selectExpr("'SKU' || id as sku_id", "1 as quantity").write.parquet(f"{scratch_dir}/ids")
    ids = spark.read.parquet(f"{scratch_dir}/ids")
    plan = assortment._close(*[ids.selectExpr("sku_id as plain")] * 2, 2)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_tasks_do_not_grow_with_the_table(spark):
    assert spread(spark.range(1000), "id", size=90).rdd.getNumPartitions() == 12
    assert spread(spark.range(0), "id").count() == 0
    columns = "order_id string, store_id string, sku_id string, quantity int, order_timestamp string, order_date date"
    lines = spark.createDataFrame([], columns)
    products = spark.createDataFrame([], "sku_id string, category string, unit_price decimal(10,2)")
    for result in (duplicate_order_lines(lines), assortment.sales_with_subtotals(lines, products)):
        assert "RepartitionByExpression" in result._jdf.queryExecution().optimizedPlan().toString()
