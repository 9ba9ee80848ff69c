"""Alerts for operations whose contract has an active renegotiation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditflow.functions.text import contract_key
from creditflow.operators.joins import join_lookup
from creditflow.operators.renegotiations import filter_active_versions
from creditflow.settings import RenegotiationPolicy
from creditflow.sinks.batches import BatchTable
from creditflow.storage import materialize, scratch_scope
from creditflow.streaming.jobs import StreamJob


def alert_renegotiations(
    operations: DataFrame,
    renegotiations: DataFrame,
    folder: str,
    policy: RenegotiationPolicy,
) -> StreamJob:
    """Emit one alert per operation and distinct agreement version as soon as both have arrived.

    Either side can be arbitrarily late, so a stream-stream join would keep every operation in executor state
    indefinitely and send a skewed contract key to a single task. Instead, both sides are persisted as narrow
    tables, and each micro-batch joins the new rows on one side to the other side's rows by contract.
    """
    spark = operations.sparkSession
    keyed_operations = operations.select(
        "op_id", "dt_data", contract_key("contrt").alias("contract")
    ).dropna(subset="contract")
    versions = filter_active_versions(renegotiations, policy).select(
        "contract", "updated", "new_contract"
    )
    events = keyed_operations.unionByName(versions, allowMissingColumns=True)
    operation_log = BatchTable(
        spark, f"{folder}/operations", keyed_operations.schema, key=["contract"]
    )
    version_log = BatchTable(
        spark, f"{folder}/versions", versions.schema, key=["contract"]
    )
    alerts = BatchTable(spark, f"{folder}/alerts", events.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_version = col("updated").isNotNull()
        with scratch_scope(spark):
            batch_versions = materialize(
                batch.filter(is_version).select(*versions.columns).distinct(),
                "versions",
            )
            existing_versions = version_log.matching(batch_versions, before=batch_id)
            new_versions = version_log.append(
                join_lookup(
                    batch_versions, existing_versions, versions.columns, "left_anti"
                ),
                batch_id,
            )
        new_operations = operation_log.append(batch.filter(~is_version), batch_id)
        new_operation_alerts = new_operations.join(
            version_log.matching(new_operations, before=batch_id), "contract"
        )
        new_version_alerts = operation_log.matching(new_versions).join(
            new_versions, "contract"
        )
        alerts.append(new_operation_alerts.unionByName(new_version_alerts), batch_id)

    return StreamJob(events, write_batch, alerts.read, folder)
