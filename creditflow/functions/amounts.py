"""Parsing and arithmetic helpers for monetary amounts and other numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    greatest,
    least,
    lit,
    regexp_substr,
    replace,
    try_divide,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Stricter than a cast, which also accepts NaN, type suffixes, control characters and non-Latin digits.
_MANTISSA_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?+0*\d{1,3})?+\s*+\z"
_EXTREME_EXPONENT_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?+\d++\s*+\z"


def number(text: Column, sql_type: str = "double") -> Column:
    """Parse a decimal string as ``sql_type``, returning null if it is invalid or out of range."""
    # An exponent in the millions would stall or fail a decimal cast; a double just underflows to 0 or overflows.
    via_double = text.try_cast("double").try_cast(sql_type)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(sql_type)).when(
        text.rlike(_EXTREME_EXPONENT_PATTERN), via_double
    )


def parse_count(text: Column | str) -> Column:
    """Parse a string of 1 to 18 digits as a bigint, returning null for any other input."""
    return regexp_substr(text, lit(r"\A[0-9]{1,18}\z")).cast("bigint")


def readable_amount(text: Column) -> Column:
    """Parse an amount, returning null if it is invalid.

    Commas are treated as decimal points, and the value is rounded to the cent, half away from zero.
    """
    return number(replace(text, lit(","), lit(".")), AMOUNT_TYPE)


def coalesce_zero(value: Column, sql_type: str = AMOUNT_TYPE) -> Column:
    return coalesce(value.cast(sql_type), lit(0).cast(sql_type))


def amount(text: Column) -> Column:
    """Parse an amount for use in sums, treating missing and invalid values as 0."""
    return coalesce_zero(readable_amount(text))


def sum_amounts(raw_amounts: Column) -> Column:
    """Parse an array of strings as amounts and return their exact sum."""
    return aggregate(
        array_compact(raw_amounts),
        lit(0).cast(TOTAL_TYPE),
        lambda acc, text: (acc + amount(text)).cast(TOTAL_TYPE),
    )


def total(value: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return coalesce_zero(F.sum(value), TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    return least(greatest(value, lower_bound), upper_bound)
