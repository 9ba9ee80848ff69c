"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from creditflow.operators.flatten import flatten_operations
from creditflow.sources.archive import SCHEMAS

# Make small inputs use the same execution paths as large ones: many tasks and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.files.openCostInBytes": "1024",
}


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_archive_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with an archive table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_archive(output_dir: Path, tables: dict[str, Sequence[dict]]) -> str:
    """Write the given rows as a Parquet archive and return its path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_staged_rows(*rows: dict) -> list[dict]:
    """Build staged operation rows with IDs starting at 1 and defaults for non-nullable columns."""
    defaults = {"dt_data": "20260131", "loaded_at": datetime(2026, 2, 2), "op_pos": 0}
    return [
        {"op_id": op_id, **defaults, **row} for op_id, row in enumerate(rows, start=1)
    ]


def make_flat_operations(spark: SparkSession, *rows: dict) -> DataFrame:
    return flatten_operations(
        make_archive_df(spark, "credit_ops", make_staged_rows(*rows))
    )


def make_extract_line(
    account: str,
    statuses: str = "AA",
    days: str = "00000",
    flag: str = "N",
    org: str = "212",
) -> str:
    line = (org + "000" + account.ljust(19)).ljust(82) + statuses
    return ((line.ljust(170) + days).ljust(591) + flag).ljust(600)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows read by its scans."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_counts = to_multiset(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )
