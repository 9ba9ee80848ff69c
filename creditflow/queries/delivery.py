"""Entry points for the end-to-end monthly delivery and its individual outputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditflow.functions.codes import control_type
from creditflow.functions.text import account_key
from creditflow.layout import CLIENT, OPERATION, RUNOFF, RUNON
from creditflow.operators import documents
from creditflow.operators.flatten import with_amounts
from creditflow.operators.fragments import with_operation_xml
from creditflow.operators.matching import assign_route, attach_agreements, drop_blocked
from creditflow.operators.monthly import distinct_values
from creditflow.operators.totals import modality_sums
from creditflow.plans.control_totals import run_with_control_totals
from creditflow.plans.datasets import summarize_datasets, write_dataset, write_datasets
from creditflow.plans.normalization import (
    apply_lookups_and_rules,
    select_normalized_rows,
)
from creditflow.quality.delivered_files import (
    compute_document_metrics,
    read_audits,
    read_operations,
)
from creditflow.queries.inputs import SETTINGS, QueryInputs
from creditflow.session import run_concurrently
from creditflow.sinks.delivery_folder import DeliveryFolder
from creditflow.sinks.tables import write_table
from creditflow.sources.register import stage_blocks, with_file_metadata
from creditflow.storage import job_folder, materialize, new_scratch_folder


def register_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly job on the source XML files and compute per-document metrics from the delivered output."""
    with job_folder(spark, "output") as output_dir:
        job = QueryInputs(spark, data_dir).monthly_job(output_dir)
        return job.summarize(spark, job.run(spark))


def register_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source XML once, apply all lookups and rules, and return the stored normalized operations."""
    with job_folder(spark, "output") as output_dir:
        register = QueryInputs(spark, data_dir).monthly_job(output_dir).normalize(spark)
    return register.operations.select(
        *(
            "dt_data",
            "file_name",
            "op_pos",
            "cd",
            "tp",
            "cd_1",
            "cpf",
            "tpctrl",
            "contrt",
            "modalidade",
            "ipoc",
        ),
        *(
            "info_cd",
            "info_ident",
            "info_tp",
            "info_valor",
            "info_qtd",
            "caracespecial",
        ),
        *("excluded", "renegotiated", "route"),
        col("vlrcontr_amount").alias("vlrcontr"),
        col("vlrcontbr_amount").alias("vlrcontbr"),
        "balance",
    )


def delivery_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: deliver one of the two documents, delete the source files, then resume the job."""
    with job_folder(spark, "output") as output_dir:
        job = QueryInputs(spark, data_dir).monthly_job(output_dir)
        job.deliver_documents(job.normalize(spark), routes=[RUNOFF])
    return compute_document_metrics(
        spark, job.folder, replace(job, resume=True).run(spark)
    ).drop("total_cli")


def delivery_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List one output folder's contents after a full run, a rerun without work tables, and one without audit tables."""
    rows = []
    with job_folder(spark, "output") as output_dir:
        job = QueryInputs(spark, data_dir).monthly_job(output_dir)
        prepared = job.prepare(spark)
        for run_no, variant in enumerate(
            (job, replace(job, keep_work=False), replace(job, keep_audit=False)),
            start=1,
        ):
            variant.run(spark, prepared)
            rows += [
                (run_no, name, count is not None, count)
                for name, count in variant.inventory(spark).items()
            ]
    return spark.createDataFrame(
        rows, "run_no int, output_name string, available boolean, row_count bigint"
    )


def delivery_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job and reconcile source totals with removed plus delivered totals, per date and modality."""
    with job_folder(spark, "output") as output_dir:
        return run_with_control_totals(
            spark, QueryInputs(spark, data_dir).monthly_job(output_dir)
        )


def runon_document_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the run-on operations under the receiving institution's ID and read them back."""
    return _deliver_route(QueryInputs(spark, data_dir), RUNON)


def runoff_document_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the run-off operations under the source institution's header and read them back."""
    return _deliver_route(QueryInputs(spark, data_dir), RUNOFF)


def document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's root tag with its actual client count, without writing the documents."""
    inputs = QueryInputs(spark, data_dir)
    headers = inputs.headers()
    key_layout = replace(
        CLIENT,
        children=(replace(OPERATION, attributes=("Contrt", "Mod"), children=()),),
    )
    keyed = with_file_metadata(
        stage_blocks(inputs.blocks(), key_layout), headers
    ).withColumn("account", account_key("contrt"))
    routed = assign_route(drop_blocked(keyed, inputs.blocked()), inputs.runoff())
    blocks = materialize(
        documents.build_client_blocks(
            routed.withColumn("tpctrl", control_type("tpctrl"))
        ),
        "blocks",
    )
    return documents.build_root_tags(
        blocks, documents.headers_by_date(headers, blocks), SETTINGS.institution
    )


def branch_datasets_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the staged operations, write the seven downstream datasets, and summarize the stored data."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_scratch_folder(spark, "output")
    enriched = apply_lookups_and_rules(
        inputs.operations(), inputs.stored_lookups(), SETTINGS
    )
    normalized = write_table(
        select_normalized_rows(enriched), f"{output_dir}/normalized"
    )
    return summarize_datasets(
        write_datasets(normalized, output_dir, SETTINGS.institution),
        SETTINGS.institution,
    )


def modality_report_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and deliver the 33 exact sums per date and modality for all, run-on and run-off operations."""
    output_dir = new_scratch_folder(spark, "output")
    sums = modality_sums(
        with_amounts(QueryInputs(spark, data_dir).reported_operations())
    )
    stored_sums = write_dataset(sums, output_dir, "modality_sums")
    DeliveryFolder(f"{output_dir}/delivery").write(
        documents.render_report_lines(stored_sums)
    )
    return stored_sums


def reneg_audit_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the renegotiated operations, deliver one audit file per date, and read the lines back."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = new_scratch_folder(spark, "output")
    unblocked = drop_blocked(inputs.operations(), inputs.blocked())
    audit, dates = run_concurrently(
        spark,
        lambda: write_dataset(
            documents.build_audit_rows(
                attach_agreements(unblocked, inputs.agreements())
            ),
            output_dir,
            "audit",
        ),
        lambda: materialize(unblocked.select("dt_data").distinct(), "dates"),
    )
    delivery = DeliveryFolder(f"{output_dir}/delivery")
    delivery.write(documents.audit_lines(audit, dates))
    return read_audits(spark, delivery, distinct_values(dates, "dt_data"))


def operation_xml_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each staged operation to XML with the required attribute order, child order and indentation."""
    return with_operation_xml(
        QueryInputs(spark, data_dir).operations(evenly=True)
    ).select("op_id", "op_xml")


def client_block_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged operation a client block and a position within it, for blocks of any size."""
    staged = QueryInputs(spark, data_dir).read("credit_ops")
    return documents.nest_operations(
        staged.withColumn("tpctrl", control_type("tpctrl")), "op_id"
    )


def _deliver_route(inputs: QueryInputs, route: str) -> DataFrame:
    folder, dates = inputs.deliver_documents([route])
    return read_operations(inputs.spark, folder, dates, [route]).drop("route")
