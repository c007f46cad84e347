"""Replenishment arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_demand(demand: Column, available: Column, reserved: Column, safety: Column) -> Column:
    """Shortfall against free stock, floored at 0; free stock may be negative."""
    return F.greatest(F.lit(0).cast("bigint"), demand + safety - (available - reserved))


def pack_or_one(pack: Column) -> Column:
    """Pack size clamped to at least 1 (null, zero and negatives become 1)."""
    return F.when(pack >= 1, pack).otherwise(F.lit(1)).cast("int")


def round_to_pack(net: Column, pack: Column) -> Column:
    """A positive quantity rounded up to whole packs; 0 stays 0."""
    p = pack_or_one(pack).cast("bigint")
    up = (net + p - 1).cast("bigint")
    return F.when(net > 0, up - (up % p)).otherwise(F.lit(0).cast("bigint"))


def apply_min_order(qty: Column, moq: Column) -> Column:
    """Raise a positive quantity to the minimum order quantity, without re-rounding."""
    return F.when(qty > 0, F.greatest(qty, F.coalesce(moq, F.lit(0)).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint")
    )


def order_quantity(net: Column, pack: Column, moq: Column) -> Column:
    """Net demand rounded to packs, then raised to the minimum order quantity."""
    return apply_min_order(round_to_pack(net, pack), moq)
