"""Explode nested clients into staged operations and flatten them. None of these transformations shuffle."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    transform,
    trim,
    when,
)

from creditflow.functions.amounts import sum_amounts, coalesce_zero, readable_amount
from creditflow.functions.text import account_key, contract_key
from creditflow.layout import (
    ACCOUNTING,
    AMOUNT_COLUMNS,
    BUCKET_CODES,
    BUCKET_COLUMNS,
    COLLATERAL,
    FLAT_COLUMNS,
    INFO,
    STAGE,
    VALUE_COLUMNS,
)

FLAT_ROW_COLUMNS = ("op_pos", *FLAT_COLUMNS, "account", "contract", "balance")


def explode_operations(clients: DataFrame) -> DataFrame:
    """Explode the ``client`` struct into one staged row per operation, with its zero-based position ``op_pos``.

    A client without operations keeps one row, whose ``op_pos`` and operation fields are null.
    """
    expanded = clients.select("*", "client.*").drop("client")
    exploded = expanded.select("*", posexplode_outer("ops").alias("op_pos", "op"))
    return exploded.select("*", "op.*").drop("ops", "op")


def flatten_operations(staged_df: DataFrame) -> DataFrame:
    """Add the flat columns, the join keys ``account`` and ``contract``, and the ``balance`` to staged rows.

    ``vlrcontbr`` is the operation's gross value, falling back to that of its accounting element. The
    nested columns are retained; Spark prunes any columns that downstream steps do not select.
    """
    flat_df = (
        staged_df.withColumn("_older", _legacy_layout_buckets())
        .withColumns(_flat_columns())
        .drop("_older")
    )
    return flat_df.withColumn("balance", _balance())


def with_amounts(flat_df: DataFrame) -> DataFrame:
    """Parse each of the 33 value columns as an amount and add it as ``<name>_amount``."""
    return (
        flat_df.withColumn("_amounts", _amount_array())
        .withColumns(_amount_columns())
        .drop("_amounts")
    )


def first_non_null(values: Column | str) -> Column:
    """Return the first non-null element of an array."""
    return get(array_compact(values), 0)


@cache
def _legacy_layout_buckets() -> Column:
    """Extract the 31 bucket values from the information elements, or null if the legacy layout is not in use."""
    bucket_codes = lit([str(code) for code in BUCKET_CODES])
    codes = transform("inf.cd", lambda code: trim(code))
    values = transform(
        bucket_codes,
        lambda code: get("inf.valor", array_position(codes, code).cast("int") - 1),
    )
    return when(arrays_overlap(codes, bucket_codes), values)


@cache
def _flat_columns() -> dict[str, Column]:
    columns = {
        "vlrcontbr": coalesce("vlrcontbr", "cont.vlrcontbr"),
        "account": account_key("contrt"),
        "contract": contract_key("contrt"),
    }
    for index, name in enumerate(BUCKET_COLUMNS):
        columns[name] = coalesce(f"venc.{name}", get("_older", index))
    for element in (COLLATERAL, INFO):
        for name, field in zip(element.columns, element.fields):
            columns[name] = first_non_null(f"{element.field}.{field}")
    for name, field in zip(ACCOUNTING.columns, ACCOUNTING.fields):
        columns[name] = col(f"cont.{field}")
    for name, field in zip(STAGE.columns, STAGE.fields):
        columns[name] = get(f"cont.estagio.{field}", 0)
    return columns


@cache
def _balance() -> Column:
    return sum_amounts(array(*BUCKET_COLUMNS))


@cache
def _amount_array() -> Column:
    return transform(
        array(*VALUE_COLUMNS),
        lambda text: when(text.isNotNull(), readable_amount(text)),
    )


@cache
def _amount_columns() -> dict[str, Column]:
    return {
        name: coalesce_zero(get("_amounts", index))
        for index, name in enumerate(AMOUNT_COLUMNS)
    }
