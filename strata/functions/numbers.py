"""Numeric column expressions: rounding, safe division and Python-style arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_decimal(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` digits and type the result as a decimal."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def safe_ratio(num: Column | str, den: Column | str, default: Column | float | None = None) -> Column:
    """``num / den``; NULL (or ``default``) when the denominator is zero or NULL."""
    ratio = F.try_divide(_col(num), _col(den))
    if default is None:
        return ratio
    return F.coalesce(ratio, default if isinstance(default, Column) else F.lit(default))


def floor_div(a: Column | str, b: Column | str) -> Column:
    """Python's ``a // b``: rounds toward minus infinity, unlike SQL division."""
    return F.floor(_col(a) / _col(b))


def floor_mod(a: Column | str, b: Column | str) -> Column:
    """Python's ``a % b``: the result takes the sign of the divisor."""
    a, b = _col(a), _col(b)
    return a - b * F.floor(a / b)


def read_number(text: Column | str) -> Column:
    """Text read as a decimal number (spaces around it allowed); NULL for anything else.

    ``try_cast`` alone accepts Java suffixes such as ``'1d'``, so the text must also
    look like a plain decimal number.
    """
    t = F.trim(_col(text))
    looks_numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(looks_numeric, t.try_cast("double"))
