"""Five-stage pipeline that builds a training mix from raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``creditflow.llm.queries``, and returns the retained documents with all their columns. The last stage adds ``epoch``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from creditflow.llm.decontamination import drop_contaminated
from creditflow.llm.language import fit_language_model, filter_by_language
from creditflow.llm.mixing import mix_sources
from creditflow.llm.near_duplicates import drop_near_duplicates
from creditflow.llm.queries import SOURCE_WEIGHTS, read_table
from creditflow.llm.secret_scan import redact_secrets
from creditflow.llm.tasks import materialize_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The model is trained on the labelled rows. If there are none, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts match the source weights, preserving the total word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage's output as Parquet."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage) = STAGES
        for name, stage in cleaning_stages:
            docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, "training-mix", apply_stages)
