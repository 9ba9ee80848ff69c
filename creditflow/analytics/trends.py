"""Period-over-period changes in the register. ``dates`` must always contain all business dates, sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    exists,
    explode,
    lit,
    trim,
    when,
)

from creditflow.functions.amounts import amount, safe_divide, total
from creditflow.functions.codes import is_exit
from creditflow.functions.text import trim_to_null
from creditflow.operators.monthly import (
    get_monthly_snapshots,
    next_date,
    value_on_next_date,
    value_on_previous_date,
    previous_date,
)


def compute_modality_changes(routed_df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Compare operation counts and balances per date, route and modality with those of the previous date."""
    group_keys = ["dt_data", "route", "modalidade"]
    volumes_df = routed_df.groupBy(*group_keys).agg(
        count("*").alias("operations"), total("balance").alias("balance")
    )
    # Emit each aggregate twice: as the current value for its date and as the previous value for the next date.
    target_dates = create_map(lit(True), "dt_data", lit(False), next_date(dates))
    exploded_df = volumes_df.select(
        explode(target_dates).alias("own", "dt_data"),
        *group_keys[1:],
        "operations",
        "balance",
    )
    is_current = col("own")
    comparison_df = (
        exploded_df.filter(previous_date(dates).isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.sum(when(is_current, col("operations")).otherwise(0)).alias("operations"),
            F.sum(when(~is_current, col("operations")).otherwise(0)).alias(
                "previous_operations"
            ),
            total(when(is_current, col("balance"))).alias("balance"),
            total(when(~is_current, col("balance"))).alias("previous_balance"),
        )
    )
    previous_balance = col("previous_balance")
    return comparison_df.withColumn(
        "change_ratio", safe_divide(col("balance") - previous_balance, previous_balance)
    )


def compute_turnover(flat_df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Return operations that entered the register or left it, with or without a reported exit."""
    has_exit = exists("inf.tp", lambda info_type: is_exit(trim(info_type)))
    snapshots_df = get_monthly_snapshots(flat_df, "balance", has_exit.alias("exits"))
    is_new = (
        previous_date(dates).isNotNull()
        & value_on_previous_date("op_id", dates).isNull()
    )
    is_absent_next_date = value_on_next_date("op_id", dates).isNull()
    movements = create_map(
        lit("entered"),
        when(is_new, col("dt_data")),
        when(col("exits"), "exited").otherwise("vanished"),
        when(is_absent_next_date, next_date(dates)),
    )
    return (
        snapshots_df.withColumn("movements", movements)
        .select(
            "ipoc",
            "op_id",
            "balance",
            explode("movements").alias("movement", "dt_data"),
        )
        .filter(col("dt_data").isNotNull())
        .select("dt_data", "ipoc", "movement", "op_id", "balance")
    )


def compute_stage_migrations(flat_df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Aggregate operation counts and gross value by date, previous accounting stage and current stage."""
    stage = coalesce(trim_to_null("cont_estinstfin"), lit("none"))
    snapshots_df = get_monthly_snapshots(
        flat_df, stage.alias("to_stage"), amount(col("vlrcontbr")).alias("gross")
    )
    migrations_df = (
        snapshots_df.withColumn("from_stage", value_on_previous_date("to_stage", dates))
        .filter(col("from_stage").isNotNull())
        .groupBy("dt_data", "from_stage", "to_stage")
        .agg(count("*").alias("operations"), total("gross").alias("vlrcontbr"))
    )
    from_stage_count = F.sum("operations").over(
        Window.partitionBy("dt_data", "from_stage")
    )
    return migrations_df.withColumn(
        "share", safe_divide(col("operations"), from_stage_count)
    )
