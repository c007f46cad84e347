"""Replenishment arithmetic against worked vectors and edge cases."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import net_demand, order_quantity, pack_or_one

# (demand, available, reserved, safety, pack, moq, net, quantity)
VECTORS = [
    (47, 50, 0, 10, 1, 0, 7, 7),  # single units
    (43, 50, 0, 10, 1, 10, 3, 10),  # minimum order on single units
    (45, 50, 0, 10, 6, 24, 5, 24),  # minimum order on packs
    (51, 50, 0, 10, 12, 0, 11, 12),  # round up
    (52, 50, 0, 10, 12, 0, 12, 12),  # exact pack
    (55, 50, 0, 10, 12, 0, 15, 24),  # two packs
    (41, 50, 0, 10, 6, 10, 1, 10),  # minimum order splits a pack
    (10, 5, 0, 10, 6, 48, 15, 48),  # non-default stock
    (30, 50, 20, 10, 1, 0, 10, 10),  # reservations count
    (5, 10, 40, 10, 1, 0, 45, 45),  # negative free stock
    (40, 50, 0, 10, 1, 24, 0, 0),  # covered: no order
    (41, 50, 0, 10, None, None, 1, 1),  # null pack and minimum
    (41, 50, 0, 10, 0, 0, 1, 1),  # zero pack
    (41, 50, 0, 10, -3, 0, 1, 1),  # negative pack
]


@pytest.fixture()
def vectors(spark):
    return spark.createDataFrame(
        VECTORS, "demand bigint, available bigint, reserved bigint, safety bigint, pack int, moq int, net bigint, qty bigint"
    )


def test_net_demand_and_quantity(vectors):
    out = vectors.select(
        "net", "qty",
        net_demand(F.col("demand"), F.col("available"), F.col("reserved"), F.col("safety")).alias("n"),
    ).withColumn("q", F.lit(None))
    rows = vectors.select(
        "net",
        "qty",
        net_demand(F.col("demand"), F.col("available"), F.col("reserved"), F.col("safety")).alias("n"),
        order_quantity(
            net_demand(F.col("demand"), F.col("available"), F.col("reserved"), F.col("safety")), F.col("pack"), F.col("moq")
        ).alias("q"),
    ).collect()
    assert out.count() == len(VECTORS)
    for r in rows:
        assert r["n"] == r["net"]
        assert r["q"] == r["qty"]


def test_order_covers_need_and_is_whole_packs_or_minimum(vectors):
    """Property: an order covers net demand and the minimum, and is whole packs or exactly the minimum."""
    net = net_demand(F.col("demand"), F.col("available"), F.col("reserved"), F.col("safety"))
    rows = vectors.select(net.alias("n"), order_quantity(net, F.col("pack"), F.col("moq")).alias("q"),
                          pack_or_one(F.col("pack")).alias("p"), F.coalesce("moq", F.lit(0)).alias("m")).collect()
    for r in rows:
        if r["n"] == 0:
            assert r["q"] == 0
            continue
        assert r["q"] >= r["n"] and r["q"] >= r["m"]
        assert r["q"] % r["p"] == 0 or r["q"] == r["m"]
