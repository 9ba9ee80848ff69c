from __future__ import annotations

import random
import shutil

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, read_parquet_rows


def test_each_stage_removes_only_its_injected_defects(spark, sample_dir, tmp_path):
    rng = random.Random(14)
    vocabulary = {}
    for row in read_parquet_rows(sample_dir, "documents"):
        vocabulary.setdefault(row["lang"], []).extend(
            word for word in row["text"].split() if word.isalpha()
        )

    def make_text(lang="en"):
        return " ".join(rng.choices(vocabulary[lang], k=200))

    clean_rows = [(make_text(lang), lang) for lang in sorted(vocabulary) * 20]
    # The password is a dummy test value.
    dirty_rows = [
        (None, "en"),
        ("12 34 !!", None),
        clean_rows[0],
        (clean_rows[1][0] + " more", clean_rows[1][1]),
        (
            f"{make_text()} {read_parquet_rows(sample_dir, 'benchmark')[0]['text']} {make_text()}",
            "en",
        ),
        (f"{make_text()} password=made-up-for-a-test", "en"),
    ]
    rows = [
        (doc_id, *row, f"s{doc_id % 3}", len(row[0] or ""))
        for doc_id, row in enumerate(clean_rows + dirty_rows)
    ]
    docs_df, num_clean = documents(spark, rows), len(clean_rows)
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    dropped_by_stage = []
    for name, stage in cleaning_stages:
        stage(spark, docs_df, sample_dir).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        dropped_by_stage.append(
            sorted(
                row.doc_id - num_clean
                for row in docs_df.join(output_df, "doc_id", "left_anti").collect()
            )
        )
        docs_df = output_df
    assert dropped_by_stage == [[0, 1], [2, 3], [4], []]

    (redacted,) = (row for row in docs_df.collect() if row.text != rows[row.doc_id][1])
    assert (
        redacted.doc_id == num_clean + 5
        and redacted.text.endswith(" [REDACTED]")
        and redacted.n_chars == len(redacted.text)
    )
    source_counts = dict(
        mix_stage(spark, docs_df, sample_dir).groupBy("source").count().collect()
    )
    assert all(
        abs(source_counts[f"s{i}"] - (i + 1) * (num_clean + 1) / 6) <= 1
        for i in range(3)
    )


def test_empty_corpus_produces_empty_mix(spark, sample_dir, tmp_path):
    documents(spark, []).select(DOCUMENTS_SCHEMA.names).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shutil.copyfile(f"{sample_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mixed_df.columns == [*DOCUMENTS_SCHEMA.names, "epoch"]
        and mixed_df.collect() == []
    )
