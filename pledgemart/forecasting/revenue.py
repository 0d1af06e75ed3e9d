"""Forecast each creator's revenue for the next three months with a model trained on all creators.

The model adjusts a naive baseline that repeats last month's revenue. For each forecast horizon, it
learns how far revenue moves toward current MRR and toward its recent average.
Without training data, it falls back to the baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.forecasting.linear import FeatureColumns, LinearModel
from pledgemart.functions.business import is_revenue
from pledgemart.functions.dates import month_date, month_number
from pledgemart.functions.money import to_cents, to_dollars
from pledgemart.functions.ratios import ratio
from pledgemart.operators.balances import monthly_flows
from pledgemart.operators.joins import union_all
from pledgemart.operators.month_maps import build_month_maps, get_month_value
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import Tables, raw_tables
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import AUDIT, MARTS, Output, Warehouse

HORIZON_MONTHS = 3
LOOKBACK_MONTHS = 3


def revenue_forecast(
    spark: SparkSession, data_dir: str, output: Output = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each creator's revenue for the next quarter and backtest on the previous quarter.

    Each of the two forecast origins has its own model, fitted on all earlier data. Saves the
    forecasts and the backtest errors of both the model and the naive baseline.
    """
    warehouse = Warehouse.at(spark, output)
    last_quarter = MonthRange.before(as_of, HORIZON_MONTHS)
    backtest_month = last_quarter.first
    as_of_month = last_quarter.last + 1
    table = warehouse.table(
        MARTS, "revenue_forecast", comment="Forecast revenue per creator"
    )
    raw = raw_tables(spark, data_dir)
    origins = MonthRange(
        min(_find_first_origin(raw) or backtest_month, backtest_month), as_of_month
    )
    with ScratchSpace(spark) as scratch:
        examples_df = scratch.materialize(build_forecast_examples(raw, origins))
        table.replace(
            union_all(
                forecast(examples_df, origin, as_of_month)
                for origin in (backtest_month, as_of_month)
            )
        )
    get_backtest_table(warehouse).replace(compute_backtest_errors(table.read()))
    return table.read().drop("baseline_revenue_usd")


def get_backtest_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores the output of `compute_backtest_errors`."""
    comment = "Absolute error of the revenue forecast and of repeating the last month"
    return warehouse.table(AUDIT, "revenue_forecast_backtest", comment=comment)


def build_forecast_examples(raw: Tables, origins: MonthRange) -> DataFrame:
    """Build one row per `origin` month, creator with prior revenue, and target `month`.

    `revenue_cents` is the target. All other amounts are in dollars, as of the start of `origin`.
    """
    history = MonthRange(origins.first - LOOKBACK_MONTHS, origins.last - 1)
    payments_df = raw["payment_transactions"].filter(is_revenue())
    payments_df = payments_df.filter(F.col("transaction_at") < history.close)
    payment_month = F.greatest(month_number("transaction_at"), F.lit(history.first - 1))
    revenue_df = build_month_maps(
        payments_df,
        ["creator_id"],
        payment_month,
        revenues=F.sum(to_cents("gross_amount_usd")),
    )
    pledges_df = raw["pledges"].withColumn(
        "ended_at", F.least("ended_at", "pause_started_at")
    )
    flows_df = monthly_flows(pledges_df, ["creator_id"], history)
    mrr_changes_df = build_month_maps(
        flows_df, ["creator_id"], F.col("month"), changes=F.sum("change_cents")
    )

    origin = F.col("origin")
    revenue_lags = [
        get_month_value("revenues", origin - offset - 1) / 100
        for offset in range(LOOKBACK_MONTHS)
    ]
    return (
        revenue_df.join(mrr_changes_df, "creator_id", "left")
        .withColumn(
            "origin", F.explode(F.sequence(F.lit(origins.first), F.lit(origins.last)))
        )
        .filter(F.array_min(F.map_keys("revenues")) < origin)
        .withColumn("last_revenue", revenue_lags[0])
        .withColumn("recent_revenue", sum(revenue_lags) / LOOKBACK_MONTHS)
        .withColumn("running_mrr", _opening_mrr(origin))
        .withColumn(
            "mrr_trend", F.col("running_mrr") - _opening_mrr(origin - LOOKBACK_MONTHS)
        )
        .withColumn("month", F.explode(F.sequence(origin, origin + HORIZON_MONTHS - 1)))
        .withColumn("revenue_cents", get_month_value("revenues", F.col("month")))
        .drop("revenues", "changes")
    )


def build_model_features() -> FeatureColumns:
    """Build the feature expressions, crossed with the horizon so each has its own weights."""
    last_revenue = F.col("last_revenue")
    horizon = F.col("month") - F.col("origin") + 1
    base_features = {
        "level": last_revenue,
        "gap_to_mrr": F.col("running_mrr") - last_revenue,
        "gap_to_recent": F.col("recent_revenue") - last_revenue,
        "mrr_trend": F.col("mrr_trend"),
    }
    return {
        f"{name}_month_{step}": F.when(horizon == step, feature).otherwise(0)
        for step in range(1, HORIZON_MONTHS + 1)
        for name, feature in base_features.items()
    }


def train(examples_df: DataFrame, origin: int) -> LinearModel:
    """Fit the revenue model on examples whose target is known at the forecast origin.

    Examples are weighted inversely to creator size because revenue variance grows with size.
    """
    creator_size = F.greatest(
        F.abs("last_revenue"), F.abs("recent_revenue"), F.abs("running_mrr")
    )
    train_df = (
        examples_df.filter(F.col("month") < origin)
        .withColumn("label", F.col("revenue_cents") / 100 - F.col("last_revenue"))
        .withColumn("weight", 1 / (10 + creator_size))
    )
    (has_label_variance,) = train_df.select(F.min("label") < F.max("label")).first()
    if not has_label_variance:
        return LinearModel()
    estimator = GeneralizedLinearRegression(
        fitIntercept=False, regParam=1e-3, weightCol="weight"
    )
    return LinearModel.fit(train_df, build_model_features(), estimator)


def forecast(examples_df: DataFrame, origin: int, as_of_month: int) -> DataFrame:
    """Forecast revenue from one origin, including actuals for months already observed."""
    last_revenue = F.col("last_revenue")
    is_observed = F.col("month") < as_of_month
    prediction = last_revenue + train(examples_df, origin).score(build_model_features())
    return examples_df.filter(F.col("origin") == origin).select(
        month_date("origin").alias("origin_date"),
        "creator_id",
        month_date("month").alias("month_start_date"),
        F.greatest(prediction, F.lit(0)).alias("forecast_revenue_usd"),
        F.when(is_observed, to_dollars("revenue_cents")).alias("actual_revenue_usd"),
        last_revenue.alias("baseline_revenue_usd"),
    )


def compute_backtest_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and the baseline for each observed month."""
    actual = F.col("actual_revenue_usd")
    return (
        forecasts_df.filter(actual.isNotNull())
        .groupBy("origin_date", "month_start_date")
        .agg(
            F.count("*").alias("creator_count"),
            F.sum(F.abs(F.col("forecast_revenue_usd") - actual)).alias(
                "model_error_usd"
            ),
            F.sum(F.abs(F.col("baseline_revenue_usd") - actual)).alias(
                "baseline_error_usd"
            ),
        )
        .withColumn("error_ratio", ratio("model_error_usd", "baseline_error_usd"))
    )


def _find_first_origin(raw: Tables) -> int | None:
    """Return the month after the first month with revenue, or None if there is no revenue."""
    payments_df = raw["payment_transactions"].filter(is_revenue())
    return payments_df.select(month_number(F.min("transaction_at")) + 1).first()[0]


def _opening_mrr(month: Column) -> Column:
    """Return MRR in dollars at the start of a month by summing all earlier `changes`."""
    prior_changes = F.map_values(
        F.map_filter("changes", lambda change_month, _: change_month < month)
    )
    total_cents = F.aggregate(
        prior_changes, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return F.zeroifnull(total_cents) / 100
