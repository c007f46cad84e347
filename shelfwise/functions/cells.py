"""Typing of text cells, dates and timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Order timestamps: YYYY-MM-DD, 'T' or a space, HH:MM:SS, optional fraction,
# optional trailing 'Z' (which carries no zone information and is ignored).
ORDER_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(cell: str | Column, dtype: str = "int") -> Column:
    """The whole number a text cell holds after trimming spaces, else null.

    The regex guard keeps the result independent of the session's ANSI
    setting (a non-ANSI cast would truncate '5.0' to 5); values that do not
    fit ``dtype`` become null as well.
    """
    t = F.trim(_col(cell))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def order_timestamp(text: str | Column) -> Column:
    """Order timestamp text as a zone-less timestamp, or null when malformed.

    The pattern decides which spellings are accepted; the cast to
    ``timestamp_ntz`` then reads 'T' or a space alike and ignores a
    trailing 'Z', whatever the session time zone, and nulls impossible
    dates such as month 13.
    """
    t = _col(text)
    return F.when(t.rlike(ORDER_TIMESTAMP), t.try_cast("timestamp_ntz"))


def iso_date(text: str | Column) -> Column:
    """A YYYY-MM-DD text as a date; other spellings (such as YYYY/MM/DD) give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def as_date(value: str | _dt.date | Column) -> Column:
    """A date literal from text or a ``datetime.date``."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_timestamp(value: str | _dt.datetime | Column) -> Column:
    """A zone-less timestamp literal; no session time zone is applied."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
