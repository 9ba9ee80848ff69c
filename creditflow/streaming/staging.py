"""Load the staging table from raw client blocks or from operations that may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, to_json, unhex, when

from creditflow.functions.dates import UNKNOWN_DATE
from creditflow.operators.flatten import explode_operations
from creditflow.operators.joins import join_lookup
from creditflow.operators.monthly import LOAD_ORDER, distinct_values
from creditflow.operators.ordering import get_top_n_per_group
from creditflow.operators.parsing import parse_blocks
from creditflow.sinks.batches import BatchTable
from creditflow.sinks.tables import DATE_PARTITION_COLUMNS
from creditflow.sources.register import parse_headers
from creditflow.storage import materialize, scratch_scope
from creditflow.streaming.jobs import StreamJob


def ingest_blocks(blocks: DataFrame, files: DataFrame, folder: str) -> StreamJob:
    """Parse a stream of client blocks into staged operations, with business dates from the static ``files`` table.

    Malformed blocks are written with their raw text to the same table's ``malformed=true`` partitions. This needs
    only one parse and one write per batch, and queries on operations prune those partitions.
    """
    parsed = parse_blocks(blocks)
    is_malformed = col("client").isNull()
    clients = parsed.withColumns(
        {"malformed": is_malformed, "block_text": when(is_malformed, col("block_text"))}
    )
    file_dates = parse_headers(files).select("file_id", "dt_data")
    staged = (
        explode_operations(join_lookup(clients, file_dates, ["file_id"]))
        .filter(col("malformed") | col("op_pos").isNotNull())
        .withColumn("dt_data", coalesce("dt_data", lit(UNKNOWN_DATE)))
    )
    table = BatchTable(
        blocks.sparkSession,
        f"{folder}/staging",
        staged.schema,
        ("malformed", *DATE_PARTITION_COLUMNS),
    )

    def read_operations() -> DataFrame:
        return table.read().filter(~col("malformed")).drop("malformed", "block_text")

    def read_rejected() -> DataFrame:
        return table.read().filter("malformed").select(*blocks.columns, "dt_data")

    return StreamJob(
        staged, table.append, read_operations, folder, read_rejected=read_rejected
    )


def deduplicate_operations(operations: DataFrame, folder: str) -> StreamJob:
    """Deduplicate staged operations by content, however late duplicates arrive; rows with any changed value are kept.

    No watermark can bound this state, so it is not held on executors. Instead, each row is stored with its
    content digest, and each batch looks up only its own digests in the matching business date partitions.
    """
    content = struct(*(name for name in operations.columns if name not in LOAD_ORDER))
    digest = unhex(sha2(to_json(content), 256))
    schema = operations.withColumn("digest", digest).schema
    table = BatchTable(
        operations.sparkSession,
        f"{folder}/operations",
        schema,
        DATE_PARTITION_COLUMNS,
        key=["digest"],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            deduplicated = get_top_n_per_group(
                batch.withColumn("digest", digest), ["digest"], LOAD_ORDER, 1, "place"
            )
            deduplicated = materialize(deduplicated, "batch")
            existing = table.matching(deduplicated, batch_id).filter(
                col("dt_data").isin(distinct_values(deduplicated, "dt_data"))
            )
            table.append(
                deduplicated.join(existing.select("digest"), "digest", "left_anti"),
                batch_id,
            )

    return StreamJob(
        operations, write_batch, lambda: table.read().drop("digest"), folder
    )
