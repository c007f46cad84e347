"""Column expressions shared by the operators; all run inside the JVM."""

from shelfwise.functions.cells import (
    as_date,
    as_timestamp,
    iso_date,
    order_timestamp,
    whole_number,
)
from shelfwise.functions.json import is_json_object, is_json_value
from shelfwise.functions.rules import (
    apply_min_order,
    net_demand,
    order_quantity,
    pack_or_one,
    round_to_pack,
)
from shelfwise.functions.text import money_text

__all__ = [
    "apply_min_order",
    "as_date",
    "as_timestamp",
    "is_json_object",
    "is_json_value",
    "iso_date",
    "money_text",
    "net_demand",
    "order_quantity",
    "order_timestamp",
    "pack_or_one",
    "round_to_pack",
    "whole_number",
]
