"""Tests for skewed keys and deep graphs: results must be exact, and no single task may process an entire group."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    format_string,
    greatest,
    lit,
    md5,
    nullifzero,
    sequence,
    spark_partition_id,
    unhex,
    when,
)

from creditflow.layout import HEADER
from creditflow.operators.documents import render_document_lines, nest_operations
from creditflow.operators.graphs import find_component_roots, resolve_chains
from creditflow.operators.joins import join_lookup
from creditflow.operators.matching import enrich_with_lookups
from creditflow.operators.ordering import (
    get_top_n_per_group,
    add_row_numbers,
    add_running_aggregates,
    render_and_sort,
)
from creditflow.queries import rules, source, validation
from creditflow.queries.inputs import QueryInputs
from creditflow.settings import Institution
from creditflow.sinks.delivery_folder import DeliveryFolder
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_extract_line,
    get_executed_plan,
    make_flat_operations,
    count_scanned_rows,
    collect_stage_metrics,
    write_archive,
)


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(spark, set_conf):
    set_conf(
        {
            **LARGE_DATA_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 50_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 45_000, lit(0))
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("count = 45001").count() == 45_001


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("key", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(get_top_n_per_group(df, ["key"], ["id"], 3, "place")),
    )


def test_rows_are_numbered_across_partitions(spark, set_conf):
    set_conf(LARGE_DATA_CONF)
    groups = {None: range(2000), "": range(1), "small": range(0, 30, 3)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    Random(1).shuffle(rows)
    numbered_df = add_row_numbers(
        spark.createDataFrame(rows, "key string, value int"), ["key"], ["value"]
    )
    assert_same_rows(
        numbered_df.select("key", "value", "row_no", "group_size"),
        [
            (key, value, groups[key].index(value) + 1, len(groups[key]))
            for key, value in rows
        ],
    )


def test_running_aggregates_accumulate_across_buckets_and_gaps(spark):
    rng = Random(2)
    positions = sorted([-(2**62), 2**62, *rng.sample(range(-300_000, 300_000), 400)])
    values = [rng.randrange(-9, 1000) for _ in positions]
    df = spark.createDataFrame(
        [("a", *pair) for pair in zip(positions, values)],
        "key string, place long, n int",
    )
    aggregates = {"total": (F.sum, col("n")), "peak": (F.max, col("n"))}
    running_sums = list(accumulate(values))
    running_maxes = list(accumulate(values, max))
    assert_same_rows(
        add_running_aggregates(df, ["key"], "place", aggregates).drop("key", "n"),
        zip(positions, running_sums, running_maxes),
    )
    exclusive_df = add_running_aggregates(
        df, ["key"], "place", aggregates, include_own=False
    )
    assert_same_rows(
        exclusive_df.drop("key", "n"),
        zip(positions, [None, *running_sums], [None, *running_maxes]),
    )


def test_single_client_with_identical_operations_is_written_by_multiple_tasks(
    spark, set_conf, tmp_path
):
    set_conf(LARGE_DATA_CONF)
    operations = make_flat_operations(
        spark, {"cd": "hot", "contrt": "same"}
    ).withColumns(
        {"route": lit("RUNOFF"), "source_id": explode(sequence(lit(1), lit(4000)))}
    )
    headers = operations.limit(1).select(
        "dt_data", *(lit("").alias(name) for name in HEADER.columns)
    )
    DeliveryFolder(str(tmp_path), single_file=False).write(
        render_document_lines(operations, headers, Institution())
    )
    parts = [
        part.read_text() for part in sorted(tmp_path.glob("*/content=RUNOFF/part-*"))
    ]
    assert max(part.count("<Op") for part in parts) < 1000
    assert "".join(parts).endswith(
        '<Cli Cd="hot">\n'
        + ' <Op Contrt="same"></Op>\n' * 4000
        + "</Cli>\n</Doc3040>\n"
    )


def test_documents_are_rendered_once_and_not_range_partitioned_by_text(spark, set_conf):
    set_conf({"spark.sql.debug.maxToStringFields": 1000})
    operations = make_flat_operations(spark, {"cd": "a"}).withColumns(
        {"route": lit("RUNON"), "source_id": col("op_id")}
    )
    headers = operations.select(
        "dt_data", *(lit("").alias(name) for name in HEADER.columns)
    )
    plan = get_executed_plan(
        render_document_lines(operations.repartition(2), headers, Institution())
    )
    after_shuffle, range_exchange, before_shuffle = re.split(
        r"(Exchange rangepartitioning.*)", plan
    )
    assert (
        "line" not in range_exchange
        and "<Venc" in after_shuffle
        and "<Venc" not in before_shuffle
    )


def test_skewed_group_with_same_position_is_sorted_by_rendered_text(spark, set_conf):
    set_conf(LARGE_DATA_CONF)
    op_id = col("op_id")
    contract = concat(lit("same start " * 20), format_string("%04d", op_id * 7 % 1500))
    operations = (
        make_flat_operations(spark, {"cd": "hot"})
        .withColumn("op_id", explode(sequence(lit(0), lit(3001))))
        .withColumns({"op_pos": ceil(op_id / 3000), "contrt": contract})
    )
    nested_df = nest_operations(operations, "op_id")
    expected_order = [0, *sorted(range(1, 3001), key=lambda n: n * 7 % 1500), 3001]
    assert_same_rows(
        nested_df.select("seq", "op_id"), enumerate(expected_order, start=1)
    )


def measure_result_bytes(spark, action) -> int:
    """Return the total size in bytes of the task results that ``action`` sends to the driver."""
    return sum(stage.resultSize() for stage in collect_stage_metrics(spark, action))


def with_long_text(rows):
    return rows.withColumn(
        "text", concat(lit("x" * 2000), format_string("%05d", col("id") * 7 % 10_000))
    )


def test_skewed_group_is_split_across_tasks_without_collecting_text_to_driver(
    spark, set_conf
):
    set_conf(LARGE_DATA_CONF)
    df = spark.range(0, 10_000, numPartitions=4).withColumn("key", lit(1))
    collected_rows = []

    def sort_and_collect():
        sorted_df = render_and_sort(df, ["key"], with_long_text, ["text"])
        collected_rows.extend(
            sorted_df.select("id", spark_partition_id().alias("task")).collect()
        )

    assert measure_result_bytes(spark, sort_and_collect) < 2_000_000
    assert [row.id for row in collected_rows] == sorted(
        range(10_000), key=lambda n: n * 7 % 10_000
    )
    assert max(Counter(row.task for row in collected_rows).values()) < 2500


def test_groups_that_fit_in_a_partition_are_not_materialized_before_sort(spark):
    df = spark.range(0, 30_000, numPartitions=4).withColumn("key", col("id") % 20)
    assert render_and_sort(df, ["key"], with_long_text, ["text"]).inputFiles() == []


def test_skew_detection_scans_input_once(spark):
    df = spark.range(0, 30_000, numPartitions=4).withColumn(
        "key", nullifzero(col("id") % 20)
    )
    assert (
        count_scanned_rows(
            spark, lambda: render_and_sort(df, ["key"], with_long_text, ["text"])
        )
        == 30_000
    )


def test_multiple_skewed_groups_sort_correctly_with_null_and_invalid_utf8_tiebreakers(
    spark, set_conf
):
    set_conf(LARGE_DATA_CONF)

    def render(rows):
        # Synthetic byte sequences, most of which are invalid UTF-8.
        invalid_utf8 = unhex(md5(col("id").cast("string"))).cast("string")
        return rows.withColumn("text", when(col("id") % 5 > 0, invalid_utf8))

    df = spark.range(0, 9000, numPartitions=4).withColumn(
        "key", nullifzero(col("id") % 3)
    )
    sorted_df = render_and_sort(df, ["key"], render, ["text", "id"])
    assert (
        sorted_df.select("id").collect()
        == render(df).orderBy("key", "text", "id").select("id").collect()
    )


def test_lookups_that_scale_with_register_size_are_not_broadcast(spark, tmp_path):
    lines = [
        {
            "line_id": 1,
            "file_name": "accounts.txt",
            "line_text": make_extract_line("off", "BB", flag="S"),
        }
    ]
    dump = [
        {
            "num_oper": "off",
            "ind_reneg": "2",
            "num_orgnz": "212",
            "hor_atulz": "2026-06-01",
        }
    ]
    lookups = QueryInputs(
        spark, write_archive(tmp_path, {"account_lines": lines, "reneg_dump": dump})
    ).stored_lookups()
    enriched_df = enrich_with_lookups(
        make_flat_operations(spark, {"cd": "a", "contrt": "off", "modalidade": "1904"}),
        lookups,
    )
    flags_df = enriched_df.select("route", "blocked", "renegotiated")
    assert not re.search(
        r"BroadcastHashJoin \[coalesce\((account|contract)#",
        get_executed_plan(flags_df),
    )
    assert_same_rows(flags_df, [("RUNOFF", True, True)])


@pytest.mark.parametrize("length", [1, 3, 4, 15, 16, 300])
def test_resolves_chains_of_any_length_and_detects_cycles(spark, length):
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(length)]
    cyclic_edges = [
        ("self", "self"),
        ("tail", "r0"),
        *((f"r{n}", f"r{(n + 1) % 7}") for n in range(7)),
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(
            chain_edges + cyclic_edges, "node string, successor string"
        )
    )
    expected = [(f"c{n}", f"c{length}", length - n, False) for n in range(length)]
    assert_same_rows(
        resolved_df, expected + [(node, None, None, True) for node, _ in cyclic_edges]
    )


def test_connected_components_of_path_star_and_ring_graphs(spark):
    path = Random(3).sample(range(1000), 1000)
    star = [(2500, leaf) for leaf in range(2000, 2501)]
    ring = [(3000 + n, 3000 + (n + 1) % 9) for n in range(9)]
    roots = find_component_roots(
        spark.createDataFrame(
            [*zip(path, path[1:]), *star, *ring, *ring], "a int, b int"
        )
    )
    nodes = [*range(1, 1000), *range(2001, 2501), *range(3001, 3009)]
    assert_same_rows(roots, [(node, node // 1000 * 1000) for node in nodes])


def test_blocks_are_parsed_once_in_the_jvm(spark, sample_dir):
    plan = get_executed_plan(source.xml_operation_flatten(spark, sample_dir))
    assert plan.count("from_xml(") == 1 and "Python" not in plan


def test_flattening_preserves_nested_column_pruning(spark, set_conf, sample_dir):
    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    nested_schema = (
        "venc:struct<v330:string>,inf:array<struct<cd:string,tp:string,valor:string>>"
    )
    plan = get_executed_plan(rules.special_feature_rule(spark, sample_dir))
    assert (
        f"ReadSchema: struct<op_id:bigint,caracespecial:string,{nested_schema}>" in plan
    )


def test_single_check_extracts_only_required_fields(spark, sample_dir):
    assert "regexp_extract_all" not in get_executed_plan(
        validation.check_child_order(spark, sample_dir)
    )
