"""Typed reading of numeric text from the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from esgcredit.functions.text import strip

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Anything else ('n/a', 'NaN', 'inf', decimal
# commas, booleans) is not a number.
PLAIN_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Finite double from numeric text, else null."""
    t = strip(text)
    value = F.when(t.rlike(PLAIN_NUMBER_RE), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_whole(text: Column) -> Column:
    """Integer from numeric text only when it is whole ('3.0' yes, '3.5' no)."""
    value = parse_number(text)
    return F.when(value == F.floor(value), value.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Integer flag: the number truncated toward zero (2.9 -> 2, -0.9 -> 0)."""
    return parse_number(text).try_cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null if either is null or the denominator is 0."""
    return F.when(denominator != F.lit(0), numerator / denominator)


def nan_to_null(col: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(~F.isnan(col), col)
