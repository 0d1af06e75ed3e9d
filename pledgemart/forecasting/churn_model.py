"""Predict the probability that each active pledge churns within the next quarter.

A logistic regression is trained on monthly snapshots whose label window closed by the cutoff. It
uses only the state of each pledge as of the cutoff, which prevents leakage of future data.
"""

from __future__ import annotations

import logging
import math
from collections import ChainMap
from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.forecasting.features import FEATURES, build_pledge_snapshots
from pledgemart.forecasting.linear import FeatureColumns, LinearModel
from pledgemart.functions.columns import explode_rows, sum_columns
from pledgemart.functions.ratios import ratio
from pledgemart.models.staging import load_staged_tables
from pledgemart.periods import AS_OF, MonthRange, month_start_utc, month_number_of
from pledgemart.sources.raw import Tables
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import AUDIT, MARTS, Output, Warehouse

log = logging.getLogger(__name__)

HORIZON_MONTHS = 3

# Train on a full year so that no season is over-represented.
TRAINING_MONTHS = 12

# For training, each feature is binned by rounding its logarithm to a multiple of this width.
_LOG_BIN_WIDTHS = {
    "tenure_days": 0.25,
    "engagement_score": 0.5,
    "days_since_event": 0.5,
    "failed_payments": 0.5,
    "creator_posts": 0.5,
    "amount": 1.0,
}


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    as_of: datetime = AS_OF,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Train a churn model on data before the last quarter and score pledges active at its start.

    That quarter is the holdout period, and `churned` is its actual outcome. Saves the model, scores
    and evaluation metrics; `score_running_pledges` applies the saved model to a later date.
    Training uses all pledges in the last `training_months` snapshots with known outcomes.
    """
    staged = load_staged_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    holdout = MonthRange.before(as_of, HORIZON_MONTHS)
    cutoff = holdout.first
    churned = F.isnotnull("ended_at") & (F.col("ended_at") < holdout.close)
    labels_df = staged["pledges"].select("pledge_id", churned.alias("churned"))
    scores_table = warehouse.table(
        MARTS, "churn_scores", comment="Churn risk in the held-out quarter"
    )

    with ScratchSpace(spark) as scratch:
        lookback_months = HORIZON_MONTHS + training_months - 1
        snapshots_df = scratch.materialize(
            build_snapshots_as_of(staged, cutoff, lookback_months)
        )
        model = train(snapshots_df, cutoff)
        model.save(get_model_table(warehouse))
        scores_table.replace(
            score(model, snapshots_df, cutoff).join(labels_df, "pledge_id")
        )
    get_evaluation_table(warehouse).replace(evaluate(scores_table.read()))
    return scores_table.read().select("pledge_id", "churn_probability", "churned")


def score_running_pledges(
    spark: SparkSession, data_dir: str, output: Warehouse | str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score pledges active at the start of the as-of month using the warehouse's saved model."""
    model = LinearModel.load(get_model_table(Warehouse.at(spark, output)))
    cutoff = month_number_of(as_of)
    return score(
        model,
        build_snapshots_as_of(load_staged_tables(spark, data_dir), cutoff),
        cutoff,
    )


def get_model_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of model weights read by `LinearModel.load`."""
    return warehouse.table(MARTS, "churn_model", comment="Weights of the churn model")


def get_evaluation_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores the output of `evaluate`."""
    return warehouse.table(
        AUDIT, "churn_model_quality", comment="Quality on the held-out quarter"
    )


def build_snapshots_as_of(
    staged: Tables, cutoff: int, lookback_months: int = 0
) -> DataFrame:
    """Build snapshots up to the start of month number `cutoff`, nulling out later end dates."""
    ended_at = F.col("ended_at")
    paused_at = F.col("pause_started_at")
    pledges_df = staged["pledges"].withColumn(
        "ended_at", F.when(ended_at < month_start_utc(cutoff), ended_at)
    )
    as_of_tables = ChainMap({"pledges": pledges_df}, staged)
    return build_pledge_snapshots(
        as_of_tables, MonthRange(cutoff - lookback_months, cutoff)
    ).select(
        "pledge_id",
        "month",
        "end_month",
        *FEATURES,
        (paused_at.isNotNull() & (paused_at < F.col("snapshot_at"))).alias("is_paused"),
        F.greatest(F.col("pledge_amount_usd").cast("double"), F.lit(0)).alias("amount"),
    )


def build_model_features() -> FeatureColumns:
    """Build the feature expressions. Tenure has four because churn risk drops steeply early on."""
    tenure = F.col("tenure_days")
    engagement = F.col("engagement_score")
    failures = F.col("failed_payments")
    posts = F.col("creator_posts")
    return {
        "log_tenure": F.log(30 + tenure),
        "in_first_month": F.greatest(1 - tenure / 30, F.lit(0)),
        "in_first_quarter": F.greatest(1 - tenure / 90, F.lit(0)),
        "in_first_year": F.greatest(1 - tenure / 360, F.lit(0)),
        "log_engagement": F.log1p(engagement),
        "engaged": (engagement > 0).cast("int"),
        "never_engaged": F.isnull("days_since_event").cast("int"),
        "log_days_quiet": F.log1p(F.coalesce("days_since_event", tenure)),
        "payment_failed": (failures > 0).cast("int"),
        "retry_failed": (failures > 1).cast("int"),
        "log_creator_posts": F.log1p(posts),
        "creator_silent": (posts == 0).cast("int"),
        "paused": F.col("is_paused").cast("int"),
        "log_amount": F.log1p("amount"),
    }


def train(snapshots_df: DataFrame, cutoff: int) -> LinearModel:
    """Fit the churn model on snapshots whose outcome is known at the cutoff.

    Snapshots with the same binned features are aggregated into one weighted example. This bounds
    the training set size as the platform grows, without dropping any snapshot. Falls back to the
    smoothed overall churn rate unless both classes are present.
    """
    binned_features = [
        F.expm1(F.rint(F.log1p(name) / bin_width) * bin_width).alias(name)
        for name, bin_width in _LOG_BIN_WIDTHS.items()
    ]
    horizon_end = F.col("month") + HORIZON_MONTHS
    features = build_model_features()
    binned_df = (
        snapshots_df.filter(horizon_end <= cutoff)
        .groupBy("is_paused", *binned_features)
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("end_month") < horizon_end).alias("ended"),
        )
        .withColumn("label", ratio("ended", "cases"))
    )
    with ScratchSpace(snapshots_df.sparkSession) as scratch:
        train_df = scratch.materialize(binned_df)
        n_churned, n_total = (
            train_df.select(*sum_columns("ended", "cases")).fillna(0).first()
        )
        if n_churned in (0, n_total):
            log.warning(
                "%d of %d training cases churned, so all get the same risk",
                n_churned,
                n_total,
            )
            return LinearModel(math.log((n_churned + 1) / (n_total - n_churned + 1)))
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="cases", regParam=1e-3, tol=1e-4
        )
        return LinearModel.fit(train_df, features, estimator)


def score(model: LinearModel, snapshots_df: DataFrame, cutoff: int) -> DataFrame:
    """Predict `churn_probability` for every pledge that is active at the cutoff."""
    probability = 1 / (1 + F.exp(-model.score(build_model_features())))
    active_df = snapshots_df.filter(F.col("month") == cutoff)
    return active_df.select(
        "pledge_id", "tenure_days", probability.alias("churn_probability")
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for a baseline that ranks the newest pledges as riskiest.

    Pledges are aggregated by risk score first, so only the distinct scores need to be sorted.
    """
    probability = F.col("churn_probability")
    churned = F.col("churned")
    rankings = explode_rows(
        {
            "ranking": "model",
            "risk": F.rint(10_000 * probability),
            "probability": probability,
        },
        {"ranking": "newest_first", "risk": -F.col("tenure_days"), "probability": None},
    )
    by_risk = scored_df.select(churned, rankings).groupBy("ranking", "risk")
    risk_counts_df = by_risk.agg(
        F.count_if(churned).alias("ended"),
        F.count_if(~churned).alias("stayed"),
        F.sum("probability").alias("expected"),
    )
    positives = F.col("ended")
    negatives = F.col("stayed")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("ranking").orderBy("risk"))
        - negatives / 2
    )
    n_pledges = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    by_ranking = risk_counts_df.withColumn("safer", negatives_below).groupBy("ranking")
    return by_ranking.agg(
        n_pledges.alias("pledge_count"),
        ratio(F.sum(positives), n_pledges).alias("churned_share"),
        ratio(F.sum("expected"), n_pledges).alias("mean_probability"),
        ratio(F.sum(positives * F.col("safer")), n_pairs).alias("area_under_roc"),
    )
