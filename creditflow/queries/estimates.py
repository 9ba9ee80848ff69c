"""Sketch-based approximations and predictions from models trained on earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.analytics import estimates
from creditflow.models.arrears import forecast_arrears
from creditflow.models.provision import predict_provisions
from creditflow.models.stage import predict_stages
from creditflow.queries.inputs import QueryInputs


def approx_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client counts per date and modality, with subtotals for each and a grand total."""
    return estimates.estimate_client_counts(
        QueryInputs(spark, data_dir).read("credit_ops")
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance quantiles per date and modality to help detect shifted or mis-scaled amounts."""
    return estimates.estimate_balance_quantiles(
        QueryInputs(spark, data_dir).operations()
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter clients that account for at least 0.5% of a date's operations."""
    return estimates.find_heavy_hitter_clients(
        QueryInputs(spark, data_dir).read("credit_ops")
    )


def approx_account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each date's accounts appear in the account extract."""
    inputs = QueryInputs(spark, data_dir)
    return estimates.estimate_account_coverage(
        inputs.read("credit_ops"), inputs.account_records()
    )


def stage_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months and predict the accounting stage of each operation on the latest date."""
    inputs = QueryInputs(spark, data_dir)
    return predict_stages(
        inputs.operations(), max(inputs.business_dates(), default=None)
    )


def arrears_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an operation in good standing is more than five days past due a month later."""
    inputs = QueryInputs(spark, data_dir)
    return forecast_arrears(inputs.operations(), inputs.business_dates())


def provision_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months and return predicted and reported provisions for each operation on the latest date."""
    inputs = QueryInputs(spark, data_dir)
    return predict_provisions(
        inputs.operations(), max(inputs.business_dates(), default=None)
    )
