"""Jobs that maintain history tables: operations by date, latest operation states and client versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
    year,
)

from creditflow.functions.amounts import amount, total
from creditflow.functions.text import trim_to_null
from creditflow.operators.monthly import LOAD_ORDER, distinct_values
from creditflow.operators.ordering import get_last_per_group
from creditflow.sinks.batches import BatchTable
from creditflow.sinks.tables import read_table, overwrite_partitions, write_table
from creditflow.storage import materialize, new_scratch_folder, scratch_scope

TRACKED_ATTRIBUTES = ("portecli", "classcli", "congecon")


def reload_dates(incoming: DataFrame, history_path: str) -> DataFrame:
    """Overwrite only the history partitions whose business date appears in ``incoming``.

    Returns, per date, the action taken, the row counts before and after, and the resulting contracted amount.
    ``incoming`` is evaluated twice, so it should be materialized.
    """
    history = read_table(incoming.sparkSession, history_path, incoming.schema)
    dates = history.select("dt_data", lit(False).alias("new")).union(
        incoming.select("dt_data", lit(True))
    )
    stats_before = materialize(
        dates.groupBy("dt_data").agg(
            count_if(~col("new")).alias("rows_before"), bool_or("new").alias("loaded")
        ),
        "before",
    )
    stats_after = (
        overwrite_partitions(incoming, history_path)
        .groupBy("dt_data")
        .agg(
            count("*").alias("rows_after"),
            total(amount(col("vlrcontr"))).alias("vlrcontr"),
        )
    )
    action = (
        when(~col("loaded"), "kept")
        .when(col("rows_before") > 0, "replaced")
        .otherwise("added")
    )
    return stats_after.join(stats_before, "dt_data").select(
        "dt_data", action.alias("action"), "rows_before", "rows_after", "vlrcontr"
    )


def build_operation_states(operations: DataFrame) -> DataFrame:
    """Project flattened operations to the schema of the current operations table, dropping rows without an id."""
    return operations.select(
        trim_to_null("ipoc").alias("ipoc"),
        "dt_data",
        *LOAD_ORDER,
        "cd",
        "modalidade",
        "balance",
        col("dt_data").alias("first_dt_data"),
    ).filter(col("ipoc").isNotNull())


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each operation. Out-of-order or repeated loads do not change the result."""
    return get_last_per_group(
        states, ["ipoc"], ["dt_data", *LOAD_ORDER], first_dt_data=F.min("first_dt_data")
    )


def upsert_current_operations(operations: DataFrame, path: str) -> DataFrame:
    """Upsert flattened operations into the table at ``path``, one batch per load month."""
    spark = operations.sparkSession
    states = build_operation_states(operations)
    states_by_month = states.withColumn(
        "load_month", year("loaded_at") * 100 + F.month("loaded_at")
    )
    table = BatchTable(spark, path, states.schema, resolve=newest_states)
    with scratch_scope(spark):
        staged = write_table(
            states_by_month, new_scratch_folder(spark, "loads"), ["load_month"]
        )
        for month in distinct_values(staged, "load_month"):
            table.append(staged.filter(col("load_month") == month))
    return table.read()


def client_states(operations: DataFrame) -> DataFrame:
    """Return the most recently loaded tracked attributes for each client and date."""
    clients = operations.filter(col("cd").isNotNull()).select(
        "cd", "dt_data", *LOAD_ORDER, *TRACKED_ATTRIBUTES
    )
    return get_last_per_group(clients, ["cd", "dt_data"], LOAD_ORDER).drop(*LOAD_ORDER)


def changed_states(states: DataFrame) -> DataFrame:
    """Return the states that start a new version, using the highest ``merge_no`` if a date was merged repeatedly.

    Each client has one row per merge, which bounds the window partition size.
    """
    client_window = Window.partitionBy("cd").orderBy("dt_data", "merge_no")
    state = struct(*TRACKED_ATTRIBUTES)
    return (
        states.withColumn(
            "merged_again",
            lead("dt_data").over(client_window).eqNullSafe(col("dt_data")),
        )
        .filter(~col("merged_again"))
        .withColumn("unchanged", lag(state).over(client_window).eqNullSafe(state))
        .filter(~col("unchanged"))
    )


def merge_client_history(operations: DataFrame, path: str) -> DataFrame:
    """Merge the clients in ``operations`` into the SCD Type 2 history at ``path``, oldest business date first.

    Each merge appends only that date's states. ``valid_to`` is derived on read from the client's next version.
    """
    spark = operations.sparkSession
    with scratch_scope(spark):
        states = write_table(
            client_states(operations), new_scratch_folder(spark, "client-states")
        )
        table = BatchTable(
            spark,
            path,
            states.withColumn("merge_no", lit(0)).schema,
            resolve=changed_states,
        )
        merged_dates = BatchTable(
            spark, f"{path}/_dates", states.select("dt_data").schema
        )
        dates = distinct_values(states, "dt_data")
        if (
            dates
            and not merged_dates.read().filter(col("dt_data") > dates[0]).isEmpty()
        ):
            raise ValueError(f"the history at {path} already goes beyond {dates[0]}")
        for date in dates:
            table.append(
                states.filter(col("dt_data") == date).withColumn(
                    "merge_no", lit(table.batches())
                )
            )
        merged_dates.append(states.agg(F.max("dt_data").alias("dt_data")))
    valid_to = lead("dt_data").over(Window.partitionBy("cd").orderBy("dt_data"))
    return table.read().select(
        "cd",
        col("dt_data").alias("valid_from"),
        valid_to.alias("valid_to"),
        *TRACKED_ATTRIBUTES,
    )
