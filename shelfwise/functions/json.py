"""Strict JSON validity tests evaluated by Spark's own JSON parser.

``json_array_length`` parses its argument as a JSON array and stops at the
closing bracket.  Wrapping the text as ``[text,0]`` and as ``[0,text]`` and
requiring exactly two elements both ways accepts the text only when it is one
complete JSON value: a trailing comma, a second value, a stray bracket, a cut
line or a blank line each break one of the two forms.  Duplicate object
keys are accepted, as RFC 8259 allows them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_LEADING_SPACE = r"^[ \t\n\r]+"
# A double-quoted JSON string: escapes included, no raw control character.  The
# possessive repeats keep the match free of recursion at any length.
QUOTED_STRING = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'


def is_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, surrounding white space allowed.

    Spark's parser also takes single-quoted strings, which JSON does not
    have, and raw control characters inside strings; a quote character left
    once the proper strings are removed rejects the text.
    """
    left = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    right = F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]")))
    odd_quotes = F.regexp_replace(text, QUOTED_STRING, "").rlike("[\"']")
    return F.coalesce((left == 2) & (right == 2) & ~odd_quotes, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object."""
    return is_json_value(text) & F.regexp_replace(text, _LEADING_SPACE, "").startswith("{")


def is_json_array(text: Column) -> Column:
    """True when ``text`` is exactly one JSON array."""
    return is_json_value(text) & F.regexp_replace(text, _LEADING_SPACE, "").startswith("[")
