"""Numeric helpers with pandas-like or explicitly chosen semantics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Weather stations write this value when the sensor had no reading.
TEMP_SENTINEL = 999.9

# A decimal number written as text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes SQL NULL, so that sums and comparisons skip it."""
    return F.when(~F.isnan(col), col)


def clean_temp(col: Column) -> Column:
    """Temperature with NaN and the sensor sentinel 999.9 made NULL."""
    return F.when(~F.isnan(col) & (col != F.lit(TEMP_SENTINEL)), col)


def decimal_text_to_double(col: Column, decimal_comma: bool = False) -> Column:
    """Parse trimmed decimal-number text; anything else is NULL."""
    text = F.trim(col)
    if decimal_comma:
        text = F.regexp_replace(text, ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def pos_mod(a: Column, b: Column | int) -> Column:
    """Modulo with the sign of the divisor: ((a % b) + b) % b."""
    bb = F.nullif(F.lit(b) if isinstance(b, int) else b, F.lit(0))
    return (a % bb + bb) % bb


def floor_div(a: Column, b: Column | int) -> Column:
    """Integer division rounding down, exact for all 64-bit values."""
    bb = F.nullif(F.lit(b) if isinstance(b, int) else b, F.lit(0))
    return F.call_function("div", a - pos_mod(a, bb), bb)


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Banker's rounding of x * 10^digits, divided back (NULL stays NULL)."""
    return F.rint(col * 10.0 ** digits) / 10.0 ** digits
