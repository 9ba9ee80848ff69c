from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from creditflow.sinks.batches import COMPACTION_FAN_IN, BatchTable
from creditflow.sinks.tables import overwrite_partitions, write_table
from creditflow.sinks.text_files import write_files
from creditflow.storage import (
    FileStore,
    materialize,
    new_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_executed_plan


def make_numbered_lines(spark, count):
    return (
        spark.range(count)
        .repartition(5)
        .selectExpr("id % 2 AS file", "id", "concat('é', id) AS line")
    )


def inject_failure(df, column):
    return df.withColumn(
        column, when(col("id") == 1, raise_error("stop")).otherwise(col(column))
    )


@pytest.mark.parametrize("joined_by", ["offsets", "file system"])
def test_merges_part_files_into_one_sorted_file_per_key(
    spark, set_conf, tmp_path, monkeypatch, joined_by
):
    set_conf({**LARGE_DATA_CONF, "spark.sql.files.maxRecordsPerFile": 70})
    if joined_by == "file system":
        monkeypatch.setattr(FileStore, "is_mounted", False)
        monkeypatch.setattr(
            FileStore, "_plain_fs", lambda store: store._fs.getRawFileSystem()
        )
    write_files(
        make_numbered_lines(spark, 1000),
        str(tmp_path),
        ["file"],
        ["id"],
        "{}.txt".format,
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        f"{file}.txt": "".join(f"é{i}\n" for i in range(file, 1000, 2))
        for file in (0, 1)
    }


def test_failed_write_preserves_existing_file_and_cleans_up(spark, tmp_path):
    (tmp_path / "0.txt").write_text("earlier")
    with pytest.raises(Exception, match="stop"):
        write_files(
            inject_failure(make_numbered_lines(spark, 10), "line"),
            str(tmp_path),
            ["file"],
            ["id"],
            "{}.txt".format,
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "0.txt": "earlier"
    }


def test_rename_overwrites_target_when_filesystem_rename_fails(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "new").write_text("new")
    (tmp_path / "old").write_text("old")
    monkeypatch.setattr(
        FileStore,
        "_plain_fs",
        lambda store: SimpleNamespace(rename=lambda *paths: False),
    )
    FileStore(spark, str(tmp_path)).rename(f"{tmp_path}/new", f"{tmp_path}/old")
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "old": "new"
    }


def test_overwrite_replaces_only_incoming_partitions_and_keeps_dates_as_strings(
    spark, tmp_path
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "dt_data string, n int")

    write_table(make_df(("00260131", 1), ("20260228", 2), ("", 3)), str(tmp_path))
    reloaded_df = overwrite_partitions(make_df(("20260228", 4)), str(tmp_path))
    assert_same_rows(reloaded_df, [("00260131", 1), ("20260228", 4), ("", 3)])
    assert_same_rows(write_table(make_df(("a/b", 5)), str(tmp_path)), [("a/b", 5)])


def test_table_recovers_from_failed_batch_and_rejects_batch_id_gap(spark, tmp_path):
    df = spark.range(2)
    table = BatchTable(spark, str(tmp_path), df.schema)
    table.append(df)
    with pytest.raises(Exception, match="stop"):
        table.append(inject_failure(df, "id"))
    assert table.read().count() == 2
    for _ in range(2):
        table.append(df, batch_id=1)
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="cannot take batch 3"):
        table.append(df, batch_id=3)


def test_compaction_bounds_number_of_batch_folders(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
            "id % 2 AS key", "id AS total"
        )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = BatchTable(spark, str(tmp_path), make_batch(0).schema, resolve=sum_by_key)
    num_batches = COMPACTION_FAN_IN**2 + 1
    for batch_id in (
        *range(COMPACTION_FAN_IN**2),
        COMPACTION_FAN_IN**2 - 1,
        COMPACTION_FAN_IN**2,
    ):
        table.append(make_batch(batch_id), batch_id)
    for before in range(num_batches - COMPACTION_FAN_IN, num_batches + 1):
        assert_same_rows(
            table.read(before), [(key, sum(range(key, before, 2))) for key in (0, 1)]
        )
    assert len(list(tmp_path.glob("level-0/*"))) == 2 * COMPACTION_FAN_IN
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_small_batch_does_not_rewrite_or_shuffle_existing_data(
    spark, set_conf, tmp_path
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    table = BatchTable(spark, str(tmp_path), spark.range(0).schema, key=["id"])
    for batch_id in range(COMPACTION_FAN_IN):
        table.append(spark.range(batch_id * 50_000, (batch_id + 1) * 50_000))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    batch_df = table.append(spark.range(-1, 2, numPartitions=1))
    matched_df = table.matching(batch_df, before=COMPACTION_FAN_IN)
    assert "PushedFilters: [In(_bucket" in get_executed_plan(
        matched_df
    ) and "partitioning" not in get_executed_plan(matched_df)
    assert_same_rows(matched_df, [(0,), (1,)])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert len(set(tmp_path.rglob("*.parquet")) - set(original_mtimes)) == 1


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/table", spark.range(0).schema)
    assert table.read().isEmpty()
    for batch_id, size in [(0, 2), (1, 5), (1, 3)]:
        table.append(spark.range(size), batch_id)
    assert (table.read().count(), table.read(before=1).count()) == (5, 2)


def test_scratch_data_uses_checkpoint_folder_and_is_deleted_on_scope_exit(spark):
    store = FileStore(spark, get_checkpoint_folder(spark))
    with scratch_scope(spark):
        folder = new_scratch_folder(spark, "test")
        (file,) = materialize(spark.range(3).coalesce(1), "test").inputFiles()
        assert (
            folder.startswith(get_checkpoint_folder(spark))
            and store.exists(folder)
            and store.exists(file)
        )
    assert not store.exists(folder) and not store.exists(file)


def test_cluster_without_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
