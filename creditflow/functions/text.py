"""String cleaning, padding and concatenation. Trimming removes spaces only; nulls propagate unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    left,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_replace,
    right,
    trim,
    when,
)

KEY_LENGTH = 19


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def contract_key(text: Column | str) -> Column:
    """Derive the join key for agreements and exclusions from a contract number."""
    return left(trim(text), lit(KEY_LENGTH))


def account_key(text: Column | str) -> Column:
    """Extract the card account key from a contract number or account field, removing control-character padding."""
    return left(regexp_replace(trim(text), r"[\x00\t\n\r]", ""), lit(KEY_LENGTH))


def strip_leading_zeros(text: Column | str) -> Column:
    """Strip leading zeros, returning null if the result is empty."""
    stripped = ltrim(text, lit("0"))
    return when(stripped != "", stripped)


def zero_pad_keep_first(text: Column | str, width: int) -> Column:
    """Trim and left-pad with zeros, truncating longer values to their first ``width`` characters."""
    return lpad(trim(text), width, "0")


def zero_pad_keep_last(
    text: Column | str, width: int, zeros: int | None = None
) -> Column:
    """Trim, prepend ``zeros`` zeros (``width`` by default) and keep the last ``width`` characters."""
    return right(concat(lit("0" * (zeros or width)), trim(text)), lit(width))


def first_integer(text: Column | str) -> Column:
    """Extract the first integer, including a directly preceding minus sign. Return 0 if there is none."""
    return coalesce(regexp_extract(text, "-?[0-9]+", 0).try_cast("int"), lit(0))


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Join fields with ``separator`` without quoting, rendering nulls as empty fields."""
    return array_join(array(*fields), separator, null_replacement="")
