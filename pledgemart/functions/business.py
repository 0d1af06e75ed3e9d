"""Single source of truth for the platform's business definitions. String comparisons are exact.

Definitions exposed as columns of the staging views are in `models.staging`.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgemart.functions.columns import first_match

# Time window after a failed payment in which a successful payment counts as a recovery.
RECOVERY_PERIOD = timedelta(hours=168)

# Platform fee as a fraction of each payment, by creator plan.
PLAN_FEE_RATES = {
    "lite": Decimal("0.05"),
    "pro": Decimal("0.08"),
    "premium": Decimal("0.12"),
}

# Minimum MRR in dollars for each creator size band; all other creators are "emerging".
SIZE_BAND_THRESHOLDS = {"top_creator": 10_000, "established": 1000}

# Expected monthly churn percentage, keyed by the first tenure month it applies to.
EXPECTED_CHURN_PCT = {1: 25, 2: 12, 4: 6, 13: 3}


def is_payment() -> Column:
    """Check whether a transaction is a pledge payment rather than a reversal."""
    return F.col("transaction_type") == "pledge_payment"


def has_succeeded() -> Column:
    """Check whether a transaction of any type succeeded."""
    return F.col("transaction_status") == "succeeded"


def has_failed() -> Column:
    """Check whether a transaction of any type failed."""
    return F.col("transaction_status") == "failed"


def is_revenue() -> Column:
    """Check whether a transaction is a successful payment."""
    return is_payment() & has_succeeded()


def is_attempt() -> Column:
    """Check whether a transaction is a payment that either succeeded or failed."""
    return is_payment() & (has_succeeded() | has_failed())


def is_active() -> Column:
    """Check whether a pledge's current status is active; it may still be paused."""
    return F.col("pledge_status") == "active"


def has_churned() -> Column:
    """Check whether a pledge's current status is churned."""
    return F.col("pledge_status") == "churned"


def is_live_at(as_of: datetime) -> Column:
    """Check whether a pledge started but did not end before `as_of`, regardless of status."""
    return (F.col("started_at") < as_of) & (
        F.isnull("ended_at") | (F.col("ended_at") >= as_of)
    )


def size_band(mrr_cents: Column) -> Column:
    """Return a creator's size band based on monthly recurring revenue."""
    bands = {
        band: mrr_cents >= 100 * threshold
        for band, threshold in SIZE_BAND_THRESHOLDS.items()
    }
    return first_match(bands, otherwise="emerging")


def expected_churn_pct(tenure_month: Column) -> Column:
    """Return the expected churn percentage for a 1-based tenure month."""
    rates_by_tenure_desc = reversed(EXPECTED_CHURN_PCT.items())
    return first_match(
        {pct: tenure_month >= start for start, pct in rates_by_tenure_desc}
    )
