"""Tests for the ML models: accuracy on held-out months and no leakage of post-cutoff data."""

import math
from unittest.mock import patch

import pytest

from pledgemart.forecasting.churn_model import (
    churn_prediction,
    get_evaluation_table,
    score_running_pledges,
)
from pledgemart.forecasting.linear import LinearModel
from pledgemart.forecasting.revenue import get_backtest_table, revenue_forecast
from pledgemart.periods import month_number_of
from pledgemart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, connect_duckdb, values

CUTOFF = "'2024-10-01'"

# Table snapshots as of the cutoff. Columns that would leak later data hold placeholder values.
CUTOFF_SNAPSHOT_QUERIES = {
    "pledges": f"""
        SELECT * REPLACE (
            if(ended_at < {CUTOFF}, ended_at, NULL) AS ended_at,
            if(pause_started_at < {CUTOFF}, pause_started_at, NULL) AS pause_started_at,
            'hidden' AS pledge_status, 'hidden' AS churn_reason, started_at AS _loaded_at
        )
        FROM pledges WHERE started_at < {CUTOFF}
    """,
    "payment_transactions": f"FROM payment_transactions WHERE transaction_at < {CUTOFF}",
    "engagement_events": f"FROM engagement_events WHERE event_at < {CUTOFF}",
    "posts": f"FROM posts WHERE published_at < {CUTOFF}",
}
ACTIVE_AT_CUTOFF_SQL = f"""
    SELECT pledge_id, epoch(started_at) AS started, (ended_at < '2025-01-01') IS TRUE AS ended
    FROM pledges
    WHERE started_at < {CUTOFF} AND (ended_at < {CUTOFF}) IS NOT TRUE
"""
BACKTEST_REVENUE_SQL = f"""
    WITH paid AS (
        SELECT creator_id, date_trunc('month', transaction_at)::DATE AS paid_in, gross_amount_usd
        FROM payment_transactions
        WHERE transaction_type = 'pledge_payment' AND transaction_status = 'succeeded'
    )
    SELECT
        creator_id,
        make_date(2024, range, 1) AS month,
        sum(if(paid_in = make_date(2024, range, 1), gross_amount_usd, 0)) AS actual,
        sum(if(paid_in = '2024-09-01', gross_amount_usd, 0)) AS september
    FROM paid, range(10, 13)
    GROUP BY creator_id, range
    HAVING min(paid_in) < {CUTOFF}
"""


@pytest.fixture(scope="module")
def export_at_cutoff(large_export, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("at_cutoff")
    for name, query in CUTOFF_SNAPSHOT_QUERIES.items():
        connect_duckdb(large_export).sql(
            f"COPY ({query}) TO '{export_dir}/{name}.parquet'"
        )
    return str(export_dir)


@pytest.fixture(scope="module")
def models(spark):
    return Warehouse.at(spark, None)


@pytest.fixture(scope="module")
def scores(spark, large_export, models):
    return churn_prediction(spark, large_export, models)


@pytest.fixture(scope="module")
def forecasts(spark, large_export, models):
    return revenue_forecast(spark, large_export, models)


def area_under_roc(y_score, y_true):
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def collect_churn_probabilities(scores_df):
    return dict(values(scores_df, "pledge_id", "churn_probability"))


def test_churn_scores_beat_recency_baseline_and_are_calibrated(
    scores, large_export, models
):
    active_pdf = connect_duckdb(large_export).sql(ACTIVE_AT_CUTOFF_SQL).df()
    pdf = scores.toPandas().merge(active_pdf, how="outer", validate="1:1")
    assert (pdf.churned == pdf.ended).all() and pdf.churn_probability.between(
        0, 1
    ).all()
    assert pdf.churn_probability.mean() == pytest.approx(pdf.ended.mean(), abs=0.05)

    auc = area_under_roc(pdf.churn_probability, pdf.ended)
    assert auc > area_under_roc(pdf.started, pdf.ended)
    reported_auc = dict(
        values(get_evaluation_table(models).read(), "ranking", "area_under_roc")
    )
    assert reported_auc["model"] == pytest.approx(auc, abs=1e-3)


def test_churn_scores_do_not_leak_post_cutoff_data(spark, scores, export_at_cutoff):
    snapshot_df = churn_prediction(spark, export_at_cutoff)
    assert collect_churn_probabilities(snapshot_df) == pytest.approx(
        collect_churn_probabilities(scores), rel=1e-9
    )


def test_saved_churn_model_reproduces_scores(spark, scores, large_export, models):
    rescored_df = score_running_pledges(spark, large_export, models, at("2024-10-01"))
    assert collect_churn_probabilities(rescored_df) == pytest.approx(
        collect_churn_probabilities(scores), rel=1e-9
    )


def test_backtest_beats_naive_baseline(forecasts, large_export, models):
    backtest_df = forecasts.where(f"origin_date = {CUTOFF}")
    expected = connect_duckdb(large_export).sql(BACKTEST_REVENUE_SQL).fetchall()
    actuals = values(
        backtest_df, "creator_id", "month_start_date", "actual_revenue_usd"
    )
    assert_same_rows(actuals, [row[:3] for row in expected])

    pairs = values(backtest_df, "forecast_revenue_usd", "actual_revenue_usd")
    model_error = sum(abs(forecast - float(actual)) for forecast, actual in pairs)
    baseline_error = sum(abs(actual - baseline) for *_, actual, baseline in expected)
    assert model_error < baseline_error
    reported_df = (
        get_backtest_table(models)
        .read()
        .groupBy()
        .sum("model_error_usd", "baseline_error_usd")
    )
    assert_same_rows(values(reported_df), [(model_error, baseline_error)])


def test_forecasts_are_finite_and_future_months_have_no_actuals(forecasts):
    assert all(
        0 <= amount < math.inf
        for (amount,) in values(forecasts, "forecast_revenue_usd")
    )
    future_df = forecasts.where("origin_date = '2025-01-01'")
    months_df = future_df.selectExpr(
        "month(month_start_date)", "actual_revenue_usd"
    ).distinct()
    assert values(months_df) == [(1, None), (2, None), (3, None)]


def test_backtest_does_not_leak_post_origin_data(spark, forecasts, export_at_cutoff):
    snapshot_rows, full_rows = (
        values(df.where(f"origin_date = {CUTOFF}").drop("actual_revenue_usd"))
        for df in (revenue_forecast(spark, export_at_cutoff), forecasts)
    )
    assert_same_rows(snapshot_rows, full_rows)


def test_churn_model_trains_with_single_positive_example(run):
    pledges = """
    pledge_id | started_at | ended_at
    veteran   | 2021-01-01 |
    left      | 2024-03-20 | 2024-04-10
    newcomer  | 2024-09-20 |
    """
    probabilities = collect_churn_probabilities(
        run("churn_prediction", pledges=pledges)
    )
    assert probabilities["newcomer"] > probabilities["veteran"]


def test_forecast_trains_on_full_history(run):
    min_origins = []

    def fake_fit(training_df, *_):
        min_origins.append(training_df.groupBy().min("origin").first()[0])
        return LinearModel()

    payments = """
    transaction_type | transaction_status | transaction_at
    pledge_payment   | succeeded          | 2019-01-05
    pledge_payment   | succeeded          | 2024-09-05
    """
    with patch.object(LinearModel, "fit", fake_fit):
        run("revenue_forecast", payment_transactions=payments)
    assert min_origins == [month_number_of(at("2019-02-01"))] * 2
