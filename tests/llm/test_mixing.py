from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
import pytest

from creditflow.llm import mixing
from creditflow.llm.mixing import mix_sources, plan_mix, allocate_budget
from creditflow.llm.queries import read_table, source_mix
from tests.llm.corpus import documents, read_parquet_rows, make_df


def test_allocate_budget_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 900, "b": 90, "c": 10, "d": 0}
    weights = {"a": 3, "b": 1, "c": 4, "d": 1}

    def compute_targets(source_weights, max_repeats):
        rows = [
            (source, size, source_weights.get(source, 0))
            for source, size in sizes.items()
        ]
        sources_df = make_df(
            spark,
            rows,
            pa.schema({"source": "string", "source_size": "int64", "weight": "int64"}),
        )
        return dict(
            sources_df.select(
                "source", allocate_budget(sources_df, 1, max_repeats)
            ).collect()
        )

    assert compute_targets(weights, 3) == {"a": 727.5, "b": 242.5, "c": 30, "d": 0}
    assert compute_targets(weights, 2) == {"a": 800, "b": 180, "c": 20, "d": 0}
    assert compute_targets({"c": 1}, 3) == {"a": 0, "b": 0, "c": 30, "d": 0}


def test_targets_are_exact_when_sources_exceed_broadcast_limit(
    spark, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    rng = random.Random(15)
    sources = [f"host{i}" for i in range(110_000)] + ["hot"] * 55_000 + [None] * 50
    rows = [
        (doc_id, "w " * rng.randint(0, 9), None, source)
        for doc_id, source in enumerate(sources)
    ]
    plan = plan_mix(documents(spark, rows), (1, 2, 3)).toArrow().to_pylist()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row["source"]] += len(rows[row["doc_id"]][1]) // 2
        sampled_sizes[row["source"]] += row["size"] * row["repeats"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    words_left = Fraction(sizes.total())
    weight_left = sum(weights.values())
    expected = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        target = min(words_left * weights[source] / weight_left, 3 * sizes[source])
        words_left, weight_left, expected[source] = (
            words_left - target,
            weight_left - weights[source],
            float(target),
        )
    assert (
        len(plan) == len(rows)
        and {row["source"]: row["target"] for row in plan} == expected
    )
    assert (
        max(abs(sampled_sizes[source] - target) for source, target in expected.items())
        <= 4.5
    )


def test_budgets_are_met_within_half_a_document_and_samples_are_nested(spark):
    rng = random.Random(8)
    sources = rng.choices(["big", "Z", "é", None], weights=[90, 6, 3, 1], k=30_000)
    rows = [
        (doc_id, "w " * rng.randint(0, 20), None, source)
        for doc_id, source in enumerate(sources)
    ]
    budgets = [0.05, 0.3, 1.0]
    plan = (
        plan_mix(documents(spark, rows), (1, 2, 3), budgets)
        .toArrow()
        .to_pandas()
        .fillna({"source": "null"})
    )

    plan["taken"] = plan["size"] * plan["repeats"]
    totals = plan.groupby(["budget", "source"]).agg({"taken": "sum", "target": "first"})
    assert ((totals["taken"] - totals["target"]).abs() <= 10).all()
    min_targets = totals.loc[0.05, "target"]
    assert (min_targets / min_targets["Z"]).to_dict() == pytest.approx(
        {"Z": 1, "big": 2, "é": 3, "null": 1}
    )
    assert totals.loc[1.0, "target"].sum() == pytest.approx(
        plan["size"].sum() / len(budgets)
    )
    repeats = plan.pivot(index="doc_id", columns="budget", values="repeats")
    assert (
        (repeats[0.05] <= repeats[0.3]).all()
        and (repeats[0.3] <= repeats[1.0]).all()
        and repeats[1.0].max() == 3
    )


def test_mix_oversamples_whole_rows_and_handles_nulls_and_duplicates(spark):
    rows = [
        (1, "w " * 50_000, "en", "unwanted"),
        (2, "a\tb\u00a0c", None, None),
        (3, None, None, "empty"),
    ]
    rows += [
        (None, "a b", "de", "small"),
        (4, "a", "de", "small"),
        (4, "a", "de", "small"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, {None: 1, "small": 1, "empty": 5})
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    row_counts = Counter((row.doc_id, row.epoch) for row in mixed_df.collect())
    assert row_counts == {
        (doc_id, epoch): 1 + (doc_id == 4)
        for doc_id in (2, None, 4)
        for epoch in (1, 2, 3)
    }


def test_mix_matches_plan_without_shuffling_or_sorting_documents(
    spark, sample_dir, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = read_table(spark, sample_dir, "documents")
    mixed_df = mix_sources(docs_df, (1, 2, 3), budget=0.7)
    mixed_df.explain()
    query_plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in query_plan
        and "hashpartitioning" not in query_plan
        and "Sort" not in query_plan
    )
    planned_repeats = {
        row.doc_id: row.repeats for row in plan_mix(docs_df, (1, 2, 3), [0.7]).collect()
    }
    assert {0, 1, 2} <= set(planned_repeats.values())
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(planned_repeats)


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), (1,)).collect() == []


def test_sample_corpus_report_is_deterministic(spark, sample_dir, set_conf):
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in read_parquet_rows(sample_dir, "documents")
    }
    report = sorted(source_mix(spark, sample_dir).collect())
    assert {row.doc_id: row.size for row in report} == sizes
    for source in {row.source for row in report}:
        rows = [row for row in report if row.source == source]
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    set_conf({"spark.sql.shuffle.partitions": 3})
    assert sorted(source_mix(spark, sample_dir).collect()) == report
