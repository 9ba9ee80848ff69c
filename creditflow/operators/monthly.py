"""Business date sequences and monthly snapshots of operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at, when

from creditflow.functions.text import trim_to_null
from creditflow.operators.ordering import get_last_per_group

LOAD_ORDER = ("loaded_at", "op_id")


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect a column's sorted distinct values. Intended for low-cardinality date or month columns."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def next_date(dates: Sequence[str]) -> Column:
    """Return the date that follows a row's ``dt_data`` in ``dates``, or null for the last date."""
    next_by_date = map_from_arrays(
        *(lit(list(part)).cast("array<string>") for part in (dates[:-1], dates[1:]))
    )
    return try_element_at(next_by_date, "dt_data")


def previous_date(dates: Sequence[str]) -> Column:
    """Return the date that precedes a row's ``dt_data`` in ``dates``, or null for the first date."""
    return next_date(dates[::-1])


def get_monthly_snapshots(operations: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``op_id`` and ``columns`` from the latest loaded row per trimmed, non-blank ``ipoc`` and date."""
    df = operations.select(
        trim_to_null("ipoc").alias("ipoc"), "dt_data", *LOAD_ORDER, *columns
    )
    return get_last_per_group(
        df.filter(col("ipoc").isNotNull()), ["ipoc", "dt_data"], LOAD_ORDER
    )


def value_on_previous_date(column: str, dates: Sequence[str]) -> Column:
    """Return the operation's value on the previous date in ``get_monthly_snapshots`` output, or null if absent."""
    return _value_on_adjacent_date(column, 1, previous_date(dates))


def value_on_next_date(column: str, dates: Sequence[str]) -> Column:
    """Return the operation's value on the next date in ``get_monthly_snapshots`` output, or null if absent."""
    return _value_on_adjacent_date(column, -1, next_date(dates))


def _value_on_adjacent_date(column: str, lag: int, expected_date: Column) -> Column:
    # An operation has at most one snapshot per business date, which bounds the window partition size.
    window = Window.partitionBy("ipoc").orderBy("dt_data")
    return when(
        F.lag("dt_data", lag).over(window) == expected_date,
        F.lag(column, lag).over(window),
    )
