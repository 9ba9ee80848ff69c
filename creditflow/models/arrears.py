"""Forecast which operations will be far enough past due next month for the card to be blocked."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from creditflow.functions.amounts import number
from creditflow.functions.text import is_true
from creditflow.models.features import build_feature_array, fit_and_score
from creditflow.operators.monthly import get_monthly_snapshots, value_on_next_date
from creditflow.settings import AccountPolicy
from creditflow.storage import materialize

log = logging.getLogger(__name__)

FEATURES = (
    "rating",
    "under_watch",
    "person",
    "client_size",
    "rate",
    "log_gross",
    "days_late",
)


def forecast_arrears(
    flat_df: DataFrame, dates: Sequence[str], policy: AccountPolicy = AccountPolicy()
) -> DataFrame:
    """Predict the probability of arrears on the last date for operations in good standing on the previous date.

    A logistic regression is trained on the earlier month-to-month outcomes. The last date is held out and
    only supplies ``became_late``, which is used to evaluate the forecast and log its ROC AUC.
    """
    days_late = col("diaatraso")
    is_late = is_true(
        trim(days_late).rlike(r"\A\+?[0-9]+\z")
        & (number(days_late) > policy.tolerated_days_late)
    )
    snapshots = get_monthly_snapshots(
        flat_df, is_late.alias("late"), build_feature_array(FEATURES).alias("values")
    )
    performing_df = snapshots.withColumn(
        "became_late", value_on_next_date("late", dates)
    ).filter(~col("late"))
    features_df = materialize(
        performing_df.select("op_id", "dt_data", "became_late", "values"),
        "arrears-features",
    )

    forecast_date = dates[-2] if len(dates) > 1 else None
    train_df = features_df.filter(
        (col("dt_data") < forecast_date) & col("became_late").isNotNull()
    )
    inference_df = features_df.filter(col("dt_data") == forecast_date)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=8, tol=0.01
    )
    scored_df = fit_and_score(
        regression,
        train_df.withColumn("label", col("became_late").cast("double")),
        inference_df,
    )
    if scored_df is None:
        log.warning(
            "there are no earlier outcomes to learn arrears from; giving even odds"
        )
        scored_df = inference_df.withColumn("prediction", lit(0.5))
    forecast = scored_df.select(
        "op_id", "became_late", col("prediction").alias("probability")
    )
    log.info(
        "arrears forecast from %s: area under the ROC curve %s",
        forecast_date,
        area_under_roc(forecast),
    )
    return forecast


def area_under_roc(forecast: DataFrame) -> float | None:
    """Return the ROC AUC: the probability that an operation that became late ranks above one that did not."""
    labeled_df = forecast.dropna().withColumn(
        "label", col("became_late").cast("double")
    )
    return (
        None
        if labeled_df.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labeled_df
        )
    )
