"""Read and write Parquet tables, partitioned by business date by default."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditflow.sinks.text_files import iter_partition_folders
from creditflow.storage import FileStore, parquet_writer

DATE_PARTITION_COLUMNS = ("dt_data",)
STALE_MARKER = "_OUTDATED"


def write_table(
    rows: DataFrame, path: str, partitions: Sequence[str] = DATE_PARTITION_COLUMNS
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return it read back from storage."""
    return _overwrite_table(rows, path, partitions, "static")


def overwrite_partitions(
    rows: DataFrame, path: str, partitions: Sequence[str] = DATE_PARTITION_COLUMNS
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table read back from storage."""
    return _overwrite_table(rows, path, partitions, "dynamic")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read with an explicit schema, which keeps the business date a string and supports empty tables."""
    # Partition paths do not distinguish empty strings from nulls, and a business date is never null.
    select_exprs = [
        "coalesce(dt_data, '') AS dt_data" if name == "dt_data" else f"`{name}`"
        for name in schema.names
    ]
    return spark.read.schema(schema).parquet(path).selectExpr(*select_exprs)


def list_partition_dates(spark: SparkSession, path: str) -> DataFrame:
    """List the table's ``dt_data`` values from its partition directories, which exist only for dates with rows."""
    dates = [
        date
        for (date,), _ in iter_partition_folders(
            FileStore(spark, path), path, len(DATE_PARTITION_COLUMNS)
        )
    ]
    return spark.createDataFrame(pa.table({"dt_data": pa.array(dates, pa.string())}))


def is_current(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` completed at ``path`` and the table has not been marked stale since."""
    store = FileStore(spark, path)
    return store.exists(f"{path}/_SUCCESS") and not store.exists(
        f"{path}/{STALE_MARKER}"
    )


def mark_stale(spark: SparkSession, path: str) -> None:
    """Add a stale marker file to the table at ``path``, if the table exists. A full overwrite clears the marker."""
    store = FileStore(spark, path)
    if store.exists(path):
        store.create(f"{path}/{STALE_MARKER}")


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def _overwrite_table(
    rows: DataFrame, path: str, partitions: Sequence[str], overwrite_mode: str
) -> DataFrame:
    options = {
        "partitionOverwriteMode": overwrite_mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    parquet_writer(rows).mode("overwrite").options(**options).partitionBy(
        *partitions
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)
