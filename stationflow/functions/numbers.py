"""Numeric parsing that returns null for invalid input, and numeric validation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, when

from stationflow.model import PLAUSIBLE_RANGES

_DECIMAL_PATTERN = r"\d++(?:\.\d*+)?"
_BARE_FRACTION_PATTERN = r"\.\d++"
_FLOAT_PATTERN = (
    rf"(?i)(?:{_DECIMAL_PATTERN}|{_BARE_FRACTION_PATTERN})(?:e[+-]?\d++)?|nan|infinity"
)


def _matches_signed_number(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+[+-]?(?:{pattern})\s*+\z")


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse a decimal string as an integer, truncating toward zero.

    Returns null for scientific notation, non-numeric input and overflow. The fractional part is
    removed before casting to avoid floating-point precision loss.
    """
    integer_part = substring_index(text, ".", 1).try_cast(integer_type)
    zero = lit(0).cast(integer_type)
    return when(_matches_signed_number(text, _DECIMAL_PATTERN), integer_part).when(
        _matches_signed_number(text, _BARE_FRACTION_PATTERN), zero
    )


def to_float(text: Column) -> Column:
    """Parse a decimal (exponent optional), NaN or Infinity. Other input, including `inf`, is null."""
    return when(_matches_signed_number(text, _FLOAT_PATTERN), text.try_cast("float"))


def has_fraction(text: Column) -> Column:
    """Check whether a decimal string has a nonzero fractional part."""
    return text.rlike(r"\.0*+[1-9]")


def not_finite(value: Column) -> Column:
    """Check whether a float is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) >= float("inf")


def is_plausible(measure: str) -> Column:
    """Check whether the `measure` column is within its plausible range; null for null input."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Return the `measure` column with values outside its plausible range set to null."""
    return when(is_plausible(measure), col(measure))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
