"""Join flat operations to the lookup tables. Only ``drop_blocked`` changes the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, trim, when

from creditflow.layout import RUNOFF, RUNON
from creditflow.operators.joins import join_lookup, flag_matches
from creditflow.operators.lookups import Lookups

_JOIN_KEYS = ("cd", "account", "contract", "modalidade")
# Lookups have one row per key, so partitions are small and balanced, and a shuffle hash join avoids two sorts.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def enrich_with_lookups(operations: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich each operation with the columns and flags from all five lookups.

    Lookups too large to broadcast would shuffle the wide rows once per join key. Instead, they are joined to
    the distinct keys, and the result is joined back to the operations once. Non-key columns are packed into
    a single struct, which the join copies as a whole rather than field by field.
    ``operations`` is read twice, so it should be materialized.
    """
    payload = struct(*(name for name in operations.columns if name not in _JOIN_KEYS))
    packed = operations.select(*_JOIN_KEYS, payload.alias("_payload"))
    enriched_keys = _join_all_lookups(
        operations.select(*_JOIN_KEYS).distinct(), lookups
    )
    joined = join_lookup(packed, enriched_keys.hint(_SHUFFLE_HASH_HINT), _JOIN_KEYS)
    return joined.select("*", "_payload.*").drop("_payload")


def drop_blocked(operations: DataFrame, blocked: DataFrame) -> DataFrame:
    """Remove the operations whose account is blocked for their modality."""
    return join_lookup(operations, blocked, _blocked_join_keys(), "left_anti")


def flag_blocked(operations: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add ``blocked``, true if ``drop_blocked`` would remove the operation."""
    return flag_matches(operations, blocked, _blocked_join_keys(), "blocked")


def assign_route(operations: DataFrame, runoff: DataFrame) -> DataFrame:
    """Add ``route``. Routes are assigned per account, so one client may be on both."""
    flagged = flag_matches(operations, runoff, ["account"], "route")
    return flagged.withColumn("route", when(col("route"), RUNOFF).otherwise(RUNON))


def attach_agreements(operations: DataFrame, agreements: DataFrame) -> DataFrame:
    """Add ``renegotiated`` and the agreement columns, joining on contract only, regardless of client."""
    joined = join_lookup(operations, agreements, ["contract"])
    return joined.withColumn("renegotiated", col("updated").isNotNull())


def attach_replacements(operations: DataFrame, replacements: DataFrame) -> DataFrame:
    """Add the ``replacement`` for the client id, or null if there is none."""
    return join_lookup(operations, replacements, ["cd"])


def flag_excluded(operations: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add ``excluded``, true if the client is excluded for this contract or for all of their contracts.

    Uses two equi-joins, because joining on the client alone would cross all its operations with all its exclusions.
    """
    is_client_wide = col("contract").isNull()
    flagged = flag_matches(
        operations, exclusions.filter(is_client_wide), ["cd"], "excluded"
    )
    flagged = flag_matches(
        flagged,
        exclusions.filter(~is_client_wide),
        ["cd", "contract"],
        "_contract_excluded",
    )
    return flagged.withColumn(
        "excluded", col("excluded") | col("_contract_excluded")
    ).drop("_contract_excluded")


def _blocked_join_keys() -> dict[str, Column]:
    return {"account": col("account"), "modalidade": trim("modalidade")}


def _join_all_lookups(df: DataFrame, lookups: Lookups) -> DataFrame:
    # Consecutive joins use different keys; otherwise they would share a shuffle, leaving a hot key in one task.
    df = attach_replacements(df, lookups.substitution)
    # These three lookups grow with the credit register, so they are never broadcast; only narrow keys are shuffled.
    df = flag_blocked(df, lookups.blocked.hint(_SHUFFLE_HASH_HINT))
    df = attach_agreements(df, lookups.reneg.hint(_SHUFFLE_HASH_HINT))
    df = assign_route(df, lookups.runoff.hint(_SHUFFLE_HASH_HINT))
    return flag_excluded(df, lookups.exclusion)
