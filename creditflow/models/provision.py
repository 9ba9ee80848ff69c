"""Estimate the expected provision of each operation, as a reference for detecting outliers."""

from __future__ import annotations

import logging

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, percentile_approx

from creditflow.functions.amounts import amount, safe_divide
from creditflow.models.features import build_feature_array, fit_and_score
from creditflow.storage import materialize

log = logging.getLogger(__name__)

FEATURES = ("stage", "days_late", "overdue_share", "rating", "secured")


def predict_provisions(flat_df: DataFrame, latest_date: str | None) -> DataFrame:
    """Train on provision-to-gross ratios before ``latest_date`` and predict the provisions for that date.

    Training ratios are capped at 1, which keeps every expected provision between 0 and the gross value. The mean
    absolute error is logged alongside that of a baseline that always predicts the median ratio.
    """
    amounts = {
        "gross": amount(col("vlrcontbr")),
        "provision": amount(col("provconsttd")),
    }
    provision_ratio = safe_divide(col("provision"), col("gross"))
    features_df = materialize(
        flat_df.withColumns(amounts)
        .filter((col("gross") > 0) & (col("provision") > 0))
        .select(
            "op_id", "dt_data", *amounts, build_feature_array(FEATURES).alias("values")
        ),
        "provision-features",
    )
    train_df = features_df.filter(col("dt_data") < latest_date).withColumn(
        "label", least(provision_ratio, lit(1.0))
    )
    inference_df = features_df.filter(col("dt_data") == latest_date)

    tree = DecisionTreeRegressor(maxDepth=6, maxBins=64, minInstancesPerNode=5, seed=1)
    scored_df = fit_and_score(tree, train_df, inference_df)
    if scored_df is None:
        log.warning(
            "no earlier operation has a provision to learn from; expecting none"
        )
        scored_df = inference_df.withColumn("prediction", lit(0.0))
    median_ratio = train_df.agg(percentile_approx(provision_ratio, 0.5)).scalar()
    mean_abs_errors = (
        scored_df.withColumn("baseline", median_ratio)
        .agg(
            *(
                avg(F.abs(col(column) - provision_ratio))
                for column in ("prediction", "baseline")
            )
        )
        .first()
    )
    log.info(
        "provision model on %s: mean error %s, against %s for the median share",
        latest_date,
        *mean_abs_errors,
    )
    expected = least("prediction", lit(1.0)) * col("gross").cast("double")
    return scored_df.select("op_id", *amounts, expected.alias("expected"))
