"""Client balance reports: top clients and clients below the reporting threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    trim,
    when,
)

from creditflow.functions.amounts import safe_divide, total
from creditflow.functions.codes import REPORTING_THRESHOLD, is_exit
from creditflow.functions.text import is_blank
from creditflow.layout import ROUTES
from creditflow.operators.ordering import get_top_n_per_group
from creditflow.storage import materialize


def rank_top_clients(flat_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` clients by balance for each date, with their share of that date's total."""
    clients_df = materialize(
        flat_df.filter(~is_blank("cd"))
        .groupBy("dt_data", trim("cd").alias("cd"))
        .agg(count("*").alias("operations"), total("balance").alias("balance")),
        "client-balances",
    )
    totals_df = clients_df.groupBy("dt_data").agg(
        F.sum("balance").alias("date_balance")
    )
    ranked_df = get_top_n_per_group(
        clients_df, ["dt_data"], [desc("balance"), "cd"], top_n, "place"
    )
    share = safe_divide(col("balance"), col("date_balance"))
    return ranked_df.join(totals_df, "dt_data").select(
        "dt_data", "place", "cd", "operations", "balance", share.alias("share")
    )


def find_clients_under_threshold(routed_df: DataFrame) -> DataFrame:
    """Find clients below the reporting threshold on a route, flagging cases caused only by the route split."""

    def aggregate_route(route: str) -> Column:
        is_on_route = col("route") == route
        return struct(
            lit(route).alias("route"),
            total(when(is_on_route, col("balance"))).alias("route_total"),
            bool_or(when(is_on_route, is_exit(col("info_tp")))).alias("exits"),
        )

    clients_df = (
        routed_df.filter(col("cd").isNotNull())
        .groupBy("dt_data", "cd")
        .agg(
            array(*map(aggregate_route, ROUTES)).alias("routes"),
            total("balance").alias("client_total"),
        )
    )
    # ``exits`` is null for routes where the client has no operations, so the filter drops those routes.
    return (
        clients_df.select("dt_data", "cd", inline("routes"), "client_total")
        .filter((col("route_total") < REPORTING_THRESHOLD) & ~col("exits"))
        .withColumn("caused_by_split", col("client_total") >= REPORTING_THRESHOLD)
        .drop("exits")
    )
