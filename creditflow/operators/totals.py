"""Control totals: exact sums per date, population and modality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode

from creditflow.functions.amounts import TOTAL_TYPE, coalesce_zero
from creditflow.layout import ALL_ROUTES, AMOUNT_COLUMNS, ROUTES, VALUE_COLUMNS

POPULATIONS = (ALL_ROUTES, *ROUTES)


def modality_sums(operations: DataFrame) -> DataFrame:
    """Sum the 33 amount columns of routed operations by ``dt_data``, ``dataset`` and ``modalidade``.

    Most amounts are zero, so they are unpivoted and only non-zero values are summed. The first amount is
    always included to preserve all-zero groups. Each amount counts towards both its route and the overall
    population, so the operations are scanned only once.
    """
    amounts = operations.select(
        "dt_data",
        "route",
        "modalidade",
        posexplode(array(*AMOUNT_COLUMNS)).alias("place", "amount"),
    )
    sums = (
        amounts.filter((col("place") == 0) | (col("amount") != 0))
        .withColumn("dataset", explode(array(lit(ALL_ROUTES), "route")))
        .groupBy("dt_data", "dataset", "modalidade")
        .pivot("place", list(range(len(VALUE_COLUMNS))))
        .agg(F.sum("amount"))
    )
    total_cols = (
        coalesce_zero(col(str(index)), TOTAL_TYPE).alias(name)
        for index, name in enumerate(VALUE_COLUMNS)
    )
    return sums.select("dt_data", "dataset", "modalidade", *total_cols)
