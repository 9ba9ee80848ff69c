"""Compare sketches with exact results and evaluate models on a holdout month."""

from __future__ import annotations

from collections import defaultdict
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from creditflow.models.arrears import forecast_arrears
from creditflow.queries import estimates
from creditflow.queries.inputs import QueryInputs
from creditflow.queries.inputs_sql import amount, filled, build_query
from tests.plain_xml import database
from tests.support import assert_same_rows, make_staged_rows, write_archive

LATEST_DATE_SQL = "(SELECT max(dt_data) FROM credit_ops)"
MODELS = [
    estimates.stage_imputation_model,
    estimates.arrears_forecast_model,
    estimates.provision_review_model,
]


@pytest.fixture(params=["large_dir", "hostile_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, select_sql: str) -> list[tuple]:
    return database(data_dir).sql(build_query(select_sql)).fetchall()


def test_client_counts_are_within_five_percent(spark, any_dir):
    grain_sql = "['date_modality', 'date', 'modality', 'all'][1 + grouping(dt_data, modalidade)]"
    counts_sql = f"""SELECT {grain_sql}, dt_data, modalidade, count(*), count(DISTINCT trim(cd, ' ')) FROM credit_ops
        WHERE {filled("cd")} GROUP BY CUBE (dt_data, modalidade) HAVING count(*) > 0"""
    exact_counts = {row[:4]: row[4] for row in run_reference_query(any_dir, counts_sql)}
    approx_counts = {
        row[:4]: row.clients
        for row in estimates.approx_client_counts(spark, any_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_balances_within_rank_tolerance(spark, any_dir):
    groups = run_reference_query(
        any_dir,
        "SELECT dt_data, modalidade, list(balance ORDER BY balance) FROM flat_ops GROUP BY ALL",
    )
    rows = {
        row[:2]: row
        for row in estimates.approx_balance_quantiles(spark, any_dir).collect()
    }
    assert len(rows) == len(groups)
    for date, modality, balances in groups:
        row, size = rows[date, modality], len(balances)
        assert (row.operations, row.min_balance, row.max_balance) == (
            size,
            balances[0],
            balances[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for value, q in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert (
                value
                in balances[
                    max(floor((q - 0.005) * size) - 1, 0) : ceil((q + 0.005) * size)
                ]
            )


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    balances = [f"9999999999999999.{cents:02d}" for cents in range(100)]
    archive = write_archive(
        tmp_path,
        {
            "credit_ops": make_staged_rows(
                *({"venc": {"v20": balance}} for balance in balances)
            )
        },
    )
    row = estimates.approx_balance_quantiles(spark, archive).first()
    assert [str(value) for value in (row.p50, row.p90, row.p99)] == [
        balances[49],
        balances[89],
        balances[98],
    ]


def test_finds_all_heavy_hitters_and_excludes_infrequent_clients(spark, any_dir):
    exact_counts = run_reference_query(
        any_dir,
        """SELECT dt_data, cd, count(*), sum(count(*)) OVER (PARTITION BY dt_data)
        FROM credit_ops WHERE cd IS NOT NULL GROUP BY 1, 2""",
    )
    heavy_hitters = {
        row[:2]: row for row in estimates.approx_heavy_clients(spark, any_dir).collect()
    }
    for date, client, count, total in exact_counts:
        if row := heavy_hitters.pop((date, client), None):
            assert (
                count >= 0.0025 * total >= abs(row.operations - count)
                and row.date_operations == total
            )
        else:
            assert count < 0.005 * total
    assert not heavy_hitters


def test_account_coverage_approximates_exact_cardinalities(spark, any_dir):
    extract_accounts = {
        account
        for (account,) in run_reference_query(
            any_dir, "SELECT account FROM extract_records"
        )
    }
    accounts_by_date = dict(
        run_reference_query(
            any_dir, "SELECT dt_data, list(account) FROM flat_texts GROUP BY 1"
        )
    )
    rows = estimates.approx_account_coverage(spark, any_dir).collect()
    assert {row.dt_data: row.operations for row in rows} == {
        date: len(accounts) for date, accounts in accounts_by_date.items()
    }
    for row in rows:
        op_accounts = set(accounts_by_date[row.dt_data]) - {None, ""}
        assert (row.op_accounts, row.extract_accounts) == pytest.approx(
            (len(op_accounts), len(extract_accounts)), rel=0.03, abs=2
        )
        assert abs(row.shared_accounts - len(op_accounts & extract_accounts)) <= max(
            0.05 * len(op_accounts | extract_accounts), 2
        )


def test_stage_predictions_cover_latest_date_and_are_accurate(
    spark, any_dir, large_dir
):
    rows = estimates.stage_imputation_model(spark, any_dir).collect()
    label_sql = "list_position(['1', '2', '3'], trim(cont.estinstfin, ' '))"
    assert_same_rows(
        [row[:2] for row in rows],
        run_reference_query(
            any_dir,
            f"SELECT op_id, {label_sql} FROM credit_ops WHERE dt_data = {LATEST_DATE_SQL}",
        ),
    )
    assert all(
        row.predicted_stage in (1, 2, 3) and 0 <= row.confidence <= 1 for row in rows
    )
    if any_dir == large_dir:
        correct_by_stage = defaultdict(list)
        for row in rows:
            correct_by_stage[row.reported_stage].append(
                row.predicted_stage == row.reported_stage
            )
        assert np.mean([np.mean(correct_by_stage[stage]) for stage in (1, 2, 3)]) >= 0.9


def test_arrears_forecast_covers_non_delinquent_operations_and_meets_auc_threshold(
    spark, any_dir, large_dir
):
    rows = estimates.arrears_forecast_model(spark, any_dir).collect()
    is_late_sql = "coalesce(try_cast(regexp_extract({}.diaatraso, '^ *[+]?[0-9]+ *$') AS HUGEINT) > 5, false)".format
    outcomes_sql = f"""SELECT a.op_id, if(b.id IS NULL, NULL, {is_late_sql("b")})
        FROM monthly_ops a LEFT JOIN monthly_ops b ON b.id = a.id AND b.dt_data = {LATEST_DATE_SQL}
        WHERE a.dt_data = (SELECT max(earlier) FROM date_pairs) AND NOT {is_late_sql("a")}"""
    assert_same_rows(
        [row[:2] for row in rows], run_reference_query(any_dir, outcomes_sql)
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if any_dir == large_dir:
        positive_scores, negative_scores = (
            np.array([r.probability for r in rows if r.became_late is label])
            for label in (True, False)
        )
        assert (
            np.mean(np.sign(positive_scores[:, None] - negative_scores) / 2 + 0.5)
            >= 0.7
        )


def test_arrears_forecast_has_no_leakage_from_latest_date(spark, sample_dir):
    inputs = QueryInputs(spark, sample_dir)
    flat_df = inputs.operations()
    dates = inputs.business_dates()
    all_late_df = flat_df.withColumn(
        "diaatraso", when(col("dt_data") == dates[-1], "99").otherwise(col("diaatraso"))
    )
    baseline, perturbed = (
        dict(forecast_arrears(df, dates).drop("became_late").collect())
        for df in (flat_df, all_late_df)
    )
    assert baseline == pytest.approx(perturbed)


def test_provision_model_outperforms_median_ratio_baseline(spark, any_dir, large_dir):
    rows = estimates.provision_review_model(spark, any_dir).collect()
    eligible_sql = f"""(SELECT op_id, dt_data, {amount("vlrcontbr")} AS gross, {amount("provconsttd")} AS provision
        FROM flat_texts WHERE gross > 0 AND provision > 0)"""
    latest_rows = run_reference_query(
        any_dir,
        f"SELECT op_id, gross, provision FROM {eligible_sql} WHERE dt_data = {LATEST_DATE_SQL}",
    )
    assert_same_rows([row[:3] for row in rows], latest_rows)
    assert all(0 <= row.expected <= float(row.gross) for row in rows)
    if any_dir == large_dir:
        [(median_ratio,)] = run_reference_query(
            any_dir,
            f"SELECT median(provision / gross) FROM {eligible_sql} WHERE dt_data < {LATEST_DATE_SQL}",
        )
        gross, provision, expected = np.array([row[1:] for row in rows], float).T
        assert np.mean(abs(expected - provision) / gross) <= 0.6 * np.mean(
            abs(median_ratio - provision / gross)
        )


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("months", [1, 2, 3])
def test_models_handle_little_or_no_training_data(spark, tmp_path, model, months):
    row = {
        "ipoc": "a",
        "vlrcontbr": "10",
        "provconsttd": "1",
        "cont": {"estinstfin": "1"},
    }
    rows = make_staged_rows(
        *({**row, "dt_data": str(month)} for month in range(months))
    )
    result = model(spark, write_archive(tmp_path, {"credit_ops": rows})).collect()
    assert len(result) == (
        0 if model is estimates.arrears_forecast_model and months == 1 else 1
    )
    assert all(0 <= row[-1] <= 10 for row in result)
