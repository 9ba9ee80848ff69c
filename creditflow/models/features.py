"""Numeric features and model fitting for flattened operations. Identifiers are never used as features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    trim,
    when,
)

from creditflow.functions.amounts import amount, sum_amounts, clamp, number, safe_divide
from creditflow.functions.codes import is_person
from creditflow.layout import BUCKET_CODES

# Defined by the regulator: ratings from best to worst, accounting stages, and the first overdue bucket.
RATINGS = ("AA", "A", "B", "C", "D", "E", "F", "G", "H", "HH")
STAGES = ("1", "2", "3")
FIRST_OVERDUE_BUCKET = 205

_DEFAULT_RATING = RATINGS.index("B") + 1
_DEFAULT_CLIENT_SIZE = 3


def reported_stage() -> Column:
    """Return the reported accounting stage as an integer, or null if it is not in ``STAGES``."""
    stage = trim("cont_estinstfin")
    return when(stage.isin(*STAGES), stage.try_cast("int"))


def build_feature_array(names: Sequence[str]) -> Column:
    """Build an array of the named features. Each is bounded and has a default, so bad input cannot break a model."""
    overdue = sum_amounts(
        array(*(f"v{code}" for code in BUCKET_CODES if code >= FIRST_OVERDUE_BUCKET))
    )
    gross = amount(col("vlrcontbr"))
    rating = array_position(lit(list(RATINGS)), trim("classop"))
    features = {
        "days_late": _impute_and_clamp(number(col("diaatraso")), 3650),
        "overdue_share": _impute_and_clamp(safe_divide(overdue, col("balance")), 1),
        "provision_share": _impute_and_clamp(
            safe_divide(amount(col("provconsttd")), greatest(gross, "balance")), 1
        ),
        "rating": when(rating > 0, rating).otherwise(_DEFAULT_RATING),
        "stage": _impute_and_clamp(reported_stage(), len(STAGES)),
        "under_watch": reported_stage().eqNullSafe(2),
        "person": is_person("tp"),
        "client_size": _impute_and_clamp(
            number(col("portecli")), 9, _DEFAULT_CLIENT_SIZE
        ),
        "rate": _impute_and_clamp(number(col("taxeft")), 1000),
        "log_gross": log1p(_impute_and_clamp(gross, 10**9)),
        "secured": col("gar_tp").isNotNull(),
    }
    return array(*(features[name].cast("double") for name in names))


def fit_and_score(
    estimator: Estimator, train_df: DataFrame, inference_df: DataFrame
) -> DataFrame | None:
    """Fit on ``values`` and ``label`` and score ``inference_df``. Return ``None`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    vector_columns = {"features": array_to_vector(col("values"))}
    return estimator.fit(train_df.withColumns(vector_columns)).transform(
        inference_df.withColumns(vector_columns)
    )


def _impute_and_clamp(value: Column, max_value: float, default: float = 0) -> Column:
    return clamp(coalesce(value, lit(default)), lit(0), lit(max_value))
