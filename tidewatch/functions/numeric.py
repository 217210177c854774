"""Parsing numbers out of text payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed around a payload value before parsing.
WHITESPACE = " \t\n\r\f\u000b"

# A decimal or exponent number, or the special values NaN and (signed) Infinity.
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^NaN\z|^[+-]?Infinity\z"


def trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITESPACE))


def parse_number(col: Column) -> Column:
    """Text -> double; NaN and Infinity parse, anything else that is not a
    plain decimal or exponent number gives null (never an error)."""
    t = trimmed(col)
    return F.when(t.rlike(_NUMBER_RE), t.try_cast("double"))


def is_number_text(col: Column) -> Column:
    """True when :func:`parse_number` would give a non-null value."""
    return F.coalesce(trimmed(col).rlike(_NUMBER_RE), F.lit(False))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def is_finite(col: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
