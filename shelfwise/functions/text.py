"""Text formatting for published files."""

from __future__ import annotations

from pyspark.sql import Column


def money_text(amount: Column) -> Column:
    """A money amount as text with exactly two decimals and a dot; null stays null.

    Casting a scale-2 decimal to string gives plain digits (no grouping
    commas, unlike ``format_number``).
    """
    return amount.cast("decimal(38,2)").cast("string")
