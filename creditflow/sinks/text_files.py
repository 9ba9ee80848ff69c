"""Write ordered text files of any size in parallel across executors.

Lines are range-partitioned and sorted, so concatenating the part files in order yields the full file.
Concatenation also avoids routing data through a single process: it uses the file system's native concat
or, on a mounted file system, tasks that copy each part to its byte offset in the target.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from creditflow.storage import FileEntry, FileStore

FileKey = tuple[str, ...]

_PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.txt")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def can_concat_parts(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the file system of ``output_dir`` supports ``write_files``. Most object stores do not."""
    store = FileStore(spark, output_dir)
    return store.is_mounted or store.can_concatenate(output_dir)


def write_parts(
    lines: DataFrame, output_dir: str, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> None:
    """Write the ``line`` column as ordered part files partitioned by ``key_cols``, overwriting those partitions.

    ``sort_cols`` should be narrow, since Spark collects a sample for range partitioning. If it is empty, ``lines``
    must already be globally sorted, with ``key_cols`` as the leading sort columns.
    """
    _sorted_writer(lines, key_cols, sort_cols).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).text(output_dir)


def write_files(
    lines: DataFrame,
    output_dir: str,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    path_fn: Callable[..., str],
) -> None:
    """Like ``write_parts``, but write a single file per key, at ``path_fn(*key)`` relative to ``output_dir``.

    Each file is staged and renamed to its final path only once complete.
    """
    spark = lines.sparkSession
    store = FileStore(spark, output_dir)
    with store.temporary_folder(output_dir, "_staging") as staging_dir:
        _sorted_writer(lines, key_cols, sort_cols).mode("append").text(staging_dir)
        parts_by_key = {
            key: list_ordered_parts(store, path)
            for key, path in iter_partition_folders(store, staging_dir, len(key_cols))
        }
        merged_paths = _concat_parts(spark, store, list(parts_by_key.values()))
        for key, path in zip(parts_by_key, merged_paths):
            store.rename(path, f"{output_dir}/{path_fn(*key)}")


def iter_partition_folders(
    store: FileStore, base_dir: str, depth: int
) -> Iterator[tuple[FileKey, str]]:
    """Yield the key and path of each partition directory, as written by ``write_parts`` with ``depth`` key columns."""
    if depth == 0:
        yield (), base_dir
        return
    for entry in store.children(base_dir):
        _, is_partition, escaped_value = entry.name.partition("=")
        if is_partition:
            value = (
                ""
                if escaped_value == _EMPTY_PARTITION_VALUE
                else unquote(escaped_value)
            )
            for key, path in iter_partition_folders(store, entry.path, depth - 1):
                yield (value, *key), path


def list_ordered_parts(store: FileStore, partition_dir: str) -> list[FileEntry]:
    """List part files sorted numerically by task and file number, since name order breaks beyond five digits."""
    return sorted(
        store.children(partition_dir),
        key=lambda part: tuple(map(int, _PART_NAME.match(part.name).groups())),
    )


def iter_start_offsets(parts: Sequence[FileEntry]) -> Iterator[int]:
    """Return the starting byte offset of each part in the concatenated file."""
    return accumulate((part.size for part in parts[:-1]), initial=0)


def _sorted_writer(
    lines: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrameWriter:
    if sort_cols:
        lines = lines.repartitionByRange(*key_cols, *sort_cols).sortWithinPartitions(
            *key_cols, *sort_cols
        )
    return (
        lines.select(*key_cols, "line")
        .write.partitionBy(*key_cols)
        .option("compression", "none")
    )


def _concat_parts(
    spark: SparkSession, store: FileStore, part_groups: list[list[FileEntry]]
) -> list[str]:
    """Concatenate each group of parts into one file in the same directory, and return the resulting paths."""
    merged_paths, copy_specs = [], []
    for parts in part_groups:
        if len(parts) == 1:
            merged_paths.append(parts[0].path)
            continue
        target = f"{parts[0].path}.whole"
        merged_paths.append(target)
        store.create(target)
        if store.is_mounted:
            for part, offset in zip(parts, iter_start_offsets(parts)):
                copy_specs.append(
                    (store.mounted_path(part.path), store.mounted_path(target), offset)
                )
        else:
            store.concatenate(target, [part.path for part in parts])

    # Copies are idempotent (same bytes, same offset), so task retries are safe.
    def copy_to_offset(copy_spec: tuple[str, str, int]) -> None:
        source_path, target_path, offset = copy_spec
        with open(source_path, "rb") as source, open(target_path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    # A network mount may lose bytes when two hosts write to the same page, so read back and verify every copy.
    def verify_copy(copy_spec: tuple[str, str, int]) -> None:
        source_path, target_path, offset = copy_spec
        with open(source_path, "rb") as source, open(target_path, "rb") as target:
            target.seek(offset)
            while expected := source.read(2**20):
                if target.read(len(expected)) != expected:
                    raise OSError(
                        f"{target_path} lost bytes written side by side; deliver in parts on this storage"
                    )

    if copy_specs:
        copy_rdd = spark.sparkContext.parallelize(
            copy_specs, min(len(copy_specs), spark.sparkContext.defaultParallelism)
        )
        copy_rdd.foreach(copy_to_offset)
        copy_rdd.foreach(verify_copy)
    return merged_paths
