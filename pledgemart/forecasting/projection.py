"""Project MRR from historical pledge inflow and expected churn rates."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import EXPECTED_CHURN_PCT, is_live_at
from pledgemart.functions.columns import explode_rows, sum_if
from pledgemart.functions.dates import in_month_range, month_number
from pledgemart.functions.money import to_cents
from pledgemart.periods import AS_OF, MonthRange, month_start_utc
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import PLEDGES

INFLOW_MONTHS = 12

# Churn is constant from this tenure month onward, so all older pledges share one bucket.
_STEADY_STATE_TENURE = max(EXPECTED_CHURN_PCT)
_TENURES = range(1, _STEADY_STATE_TENURE + 1)


def compute_survival_rate(tenure: int, months_ahead: int) -> float:
    """Return the expected share of MRR retained `months_ahead` months after a tenure month."""
    churn_pcts = (
        EXPECTED_CHURN_PCT[max(start for start in EXPECTED_CHURN_PCT if start <= month)]
        for month in range(tenure, tenure + months_ahead)
    )
    return math.prod((1 - pct / 100 for pct in churn_pcts), start=1.0)


def mrr_projection(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, months_ahead: int = 12
) -> DataFrame:
    """Project each creator's MRR for the coming months, with and without new pledges.

    Each month applies the expected churn by tenure to active pledges, then adds the creator's mean
    monthly inflow over the last year. The result is linear in current MRR by tenure, so a single
    aggregation and precomputed survival rates replace a month-by-month simulation.
    """
    lookback = MonthRange.before(as_of, INFLOW_MONTHS)
    is_live = is_live_at(lookback.close)
    is_recent = in_month_range("started_at", lookback)
    tenure = F.least(
        lookback.last + 1 - month_number("started_at"), F.lit(_STEADY_STATE_TENURE)
    )
    mrr_by_tenure = [
        sum_if(F.col("tenure") == month, "amount") / 100 for month in _TENURES
    ]
    monthly_inflow = sum_if(is_recent, "amount") / 100 / INFLOW_MONTHS
    creator_mrr_df = (
        read_raw(spark, data_dir, PLEDGES)
        .filter(is_live | is_recent)
        .withColumns(
            {"amount": to_cents("pledge_amount_usd"), "tenure": F.when(is_live, tenure)}
        )
        .groupBy("creator_id")
        .agg(F.array(*mrr_by_tenure).alias("mrr"), monthly_inflow.alias("inflow"))
    )

    projection_factors = [
        {
            "month_start_date": month_start_utc(lookback.last + step).date(),
            "surviving": [compute_survival_rate(month, step) for month in _TENURES],
            "inflows_left": sum(compute_survival_rate(1, age) for age in range(step)),
        }
        for step in range(1, months_ahead + 1)
    ]
    retained_mrr = sum(
        F.col("mrr")[index] * F.col("surviving")[index]
        for index in range(_STEADY_STATE_TENURE)
    )
    return creator_mrr_df.select("*", explode_rows(*projection_factors)).select(
        "creator_id",
        "month_start_date",
        (retained_mrr + F.col("inflow") * F.col("inflows_left")).alias(
            "projected_mrr_usd"
        ),
        retained_mrr.alias("retained_mrr_usd"),
    )
