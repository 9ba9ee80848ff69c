"""Join large, possibly skewed DataFrames to lookup tables that have one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

JoinKeys = Sequence[str] | Mapping[str, Column]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, adding its non-key columns.

    ``on`` lists the join keys, or maps each key column of the lookup to an expression over ``df``.
    The join is null-safe, so filter null keys out of the lookup if they should not match.

    There is no broadcast hint, because lookups grow with the credit register: Spark broadcasts one only if
    it is small enough. Otherwise the null-safe comparison forces a separate shuffle on each side, even if
    the lookup was just grouped by the same key. Adaptive query execution (AQE) requires that plan shape to
    split a hot key across several tasks.
    """
    keys = on if isinstance(on, Mapping) else {name: col(name) for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    conditions = [key.eqNullSafe(col(key_aliases[name])) for name, key in keys.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``, true if the row's key is in ``lookup_df``, whose keys must be unique."""
    joined = join_lookup(df, lookup_df.select(*on, lit(True).alias(flag_col)), on)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())
