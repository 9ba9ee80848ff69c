"""Approximate volume checks using mergeable sketches, which shuffle fixed-size state per group instead of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    when,
)

from creditflow.functions.amounts import TOTAL_TYPE, clamp
from creditflow.functions.text import account_key, is_blank
from creditflow.operators.joins import join_lookup
from creditflow.storage import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketch sizes, annotated with the resulting relative standard error or rank error.
_HLL_LG_CONFIG_K = 14  # 0.8%
_THETA_LG_NOM_ENTRIES = 16  # 0.4%
_QUANTILE_ACCURACY = 2000  # 0.05%

# Exceeds the floating-point error at the largest possible balance.
_ANCHOR_MAX_DISTANCE = 1000


def estimate_client_counts(operations_df: DataFrame) -> DataFrame:
    """Count operations and estimate distinct clients by date and modality, by date, by modality and overall."""
    group_keys = ["dt_data", "modalidade"]
    sketches_df = (
        operations_df.filter(~is_blank("cd"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("operations"),
            hll_sketch_agg(trim("cd"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    grain = get(
        lit(["date_modality", "date", "modality", "all"]), grouping_id().cast("int")
    )
    return (
        sketches_df.cube(*group_keys)
        .agg(
            grain.alias("grain"),
            F.sum("operations").alias("operations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clients"),
        )
        .select("grain", *group_keys, "operations", "clients")
    )


def estimate_balance_quantiles(flat_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of the balance per date and modality.

    The sketch uses floating point, which cannot represent every balance to the cent. The first pass therefore
    only finds an anchor near each quantile, and the second sketches the small, exact offsets from that anchor.
    """
    group_keys = ["dt_data", "modalidade"]
    balance = col("balance")
    balances_df = materialize(flat_df.select(*group_keys, balance), "balances")
    coarse_quantiles = percentile_approx(
        balance.cast("double"), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    anchors_df = materialize(
        balances_df.groupBy(*group_keys).agg(
            coarse_quantiles.cast(f"array<{TOTAL_TYPE}>").alias("anchors")
        ),
        "anchors",
    )

    def refine_quantile(index: int, quantile: float) -> Column:
        anchor = get("anchors", index)
        offset = (balance - anchor).cast("double")
        nearby_balance = when(F.abs(offset) <= _ANCHOR_MAX_DISTANCE, balance)
        clamped_offset = clamp(
            offset, lit(-_ANCHOR_MAX_DISTANCE), lit(_ANCHOR_MAX_DISTANCE)
        )
        estimate = F.min(anchor) + percentile_approx(
            clamped_offset, quantile, _QUANTILE_ACCURACY
        ).cast(TOTAL_TYPE)
        return clamp(estimate, F.min(nearby_balance), F.max(nearby_balance)).cast(
            TOTAL_TYPE
        )

    return (
        join_lookup(balances_df, anchors_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("operations"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            *(
                refine_quantile(index, quantile).alias(name)
                for index, (name, quantile) in enumerate(QUANTILES.items())
            ),
        )
    )


def find_heavy_hitter_clients(
    operations_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all clients with at least ``min_share`` of a date's operations, and none with less than half that share.

    A frequent-items sketch has an error bound of 3.5 * rows / sketch size, here a tenth of ``min_share``.
    """
    max_candidates = ceil(2 / min_share)
    sketch_size = ceil(35 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("cd"), lit(max_candidates), lit(sketch_size)
    )
    per_date_df = (
        operations_df.filter(col("cd").isNotNull())
        .groupBy("dt_data")
        .agg(frequent_items.alias("frequent"), count("*").alias("date_operations"))
    )
    clients_df = per_date_df.select(
        "dt_data", inline("frequent").alias("cd", "operations"), "date_operations"
    )
    return clients_df.filter(
        col("operations") >= 0.75 * min_share * col("date_operations")
    )


def estimate_account_coverage(
    operations_df: DataFrame, extract_df: DataFrame
) -> DataFrame:
    """Estimate the distinct accounts in each date's operations, in the account extract and in their intersection."""

    def build_sketch(account: Column) -> Column:
        return theta_sketch_agg(when(account != "", account), _THETA_LG_NOM_ENTRIES)

    sketches_df = (
        operations_df.groupBy("dt_data")
        .agg(
            count("*").alias("operations"),
            build_sketch(account_key("contrt")).alias("own"),
        )
        .withColumn("extract", extract_df.agg(build_sketch(col("account"))).scalar())
    )
    op_accounts, extract_accounts, shared_accounts = map(
        theta_sketch_estimate, ("own", "extract", theta_intersection("own", "extract"))
    )
    return sketches_df.select(
        "dt_data",
        "operations",
        op_accounts.alias("op_accounts"),
        extract_accounts.alias("extract_accounts"),
        least(shared_accounts, op_accounts, extract_accounts).alias("shared_accounts"),
    )
