"""Predict the accounting stage of operations, to impute missing stages and validate reported ones."""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col, get, lit

from creditflow.models.features import (
    STAGES,
    build_feature_array,
    fit_and_score,
    reported_stage,
)
from creditflow.storage import materialize

log = logging.getLogger(__name__)

FEATURES = ("days_late", "overdue_share", "provision_share", "rating")


def predict_stages(flat_df: DataFrame, latest_date: str | None) -> DataFrame:
    """Train on the dates before ``latest_date``, predict the stages for that date and log the balanced accuracy.

    A shallow tree keeps every prediction explainable by a few thresholds. Class weights are balanced
    because the rare stages are the ones that matter.
    """
    columns = {
        "reported_stage": reported_stage(),
        "values": build_feature_array(FEATURES),
    }
    features_df = materialize(
        flat_df.withColumns(columns).select("op_id", "dt_data", *columns),
        "stage-features",
    )
    labeled_df = features_df.filter(
        (col("dt_data") < latest_date) & col("reported_stage").isNotNull()
    )
    class_counts = dict(labeled_df.groupBy("reported_stage").count().collect())
    class_weights = lit(
        [
            sum(class_counts.values()) / class_counts.get(int(stage), 1)
            for stage in STAGES
        ]
    )
    label = col("reported_stage") - 1
    train_df = labeled_df.withColumns(
        {"label": label, "weight": get(class_weights, label)}
    )
    inference_df = features_df.filter(col("dt_data") == latest_date)

    tree = DecisionTreeClassifier(maxDepth=5, maxBins=128, weightCol="weight", seed=1)
    scored_df = fit_and_score(tree, train_df, inference_df)
    if scored_df is None:
        log.warning(
            "no earlier operation reports a stage; proposing stage 1 throughout"
        )
        scored_df, stage, confidence = inference_df, lit(1), lit(1 / len(STAGES))
    else:
        stage, confidence = col("prediction") + 1, array_max(
            vector_to_array(col("probability"))
        )
    predictions = scored_df.select(
        "op_id",
        "reported_stage",
        stage.cast("int").alias("predicted_stage"),
        confidence.alias("confidence"),
    )
    log.info(
        "stage model on %s: balanced accuracy %s",
        latest_date,
        balanced_accuracy(predictions),
    )
    return predictions


def balanced_accuracy(predictions: DataFrame) -> float | None:
    """Return the macro-averaged recall over the reported stages."""
    is_correct = (col("predicted_stage") == col("reported_stage")).cast("double")
    return (
        predictions.groupBy("reported_stage")
        .agg(avg(is_correct).alias("recall"))
        .agg(avg("recall"))
        .first()[0]
    )
