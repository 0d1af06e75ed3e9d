"""Additive measures for the mart, aggregated by creator and month, with amounts in cents.

Distinct patrons and posts are counted in two stages: group by patron or post, then sum the flags.
This spreads a skewed creator key across all tasks and avoids Spark replicating every input row for
each `count(DISTINCT ...)` in a single aggregation.
"""

from __future__ import annotations

from enum import Flag, auto

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.business import (
    has_churned,
    has_failed,
    has_succeeded,
    is_active,
    is_payment,
)
from pledgemart.functions.columns import alias_columns, sum_if, sum_columns
from pledgemart.functions.dates import month_start
from pledgemart.functions.money import to_cents, to_dollars, to_dollars_or_null
from pledgemart.functions.ratios import rounded_ratio
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.sources.raw import Tables

CREATOR_MONTH_KEYS = ["creator_id", "month_start_date"]

# Maps each append-only table to the timestamp column that assigns its rows to a month.
ACTIVITY_TIMESTAMP_COLUMNS = {
    "payment_transactions": "transaction_at",
    "posts": "published_at",
    "engagement_events": "event_at",
}

TIER_COUNT_COLUMNS = ("tier_1_patrons", "tier_2_patrons", "tier_3_plus_patrons")


class MeasureGroup(Flag):
    """Flags that select which measures to compute, so a job reads only the inputs it needs.

    `MRR` covers active patrons and gross MRR, and requires only active pledges.
    `PLEDGES` adds the measures over all pledges and the comparisons with earlier months.
    """

    MRR = auto()
    _OTHER_PLEDGES = auto()
    TIERS = auto()
    PAYMENTS = auto()
    CONTENT = auto()
    ENGAGEMENT = auto()
    PLEDGES = MRR | _OTHER_PLEDGES
    ALL = PLEDGES | TIERS | PAYMENTS | CONTENT | ENGAGEMENT


def aggregate_activity_by_group(
    staged: Tables,
    measure_groups: MeasureGroup = MeasureGroup.ALL,
    distinct_mrr: bool = False,
) -> list[DataFrame]:
    """Aggregate each selected measure group to one row per creator and month with activity.

    Creator ids without a matching account are included.
    """
    aggregates = []
    if MeasureGroup.MRR in measure_groups:
        pledges = staged["pledges"]
        if MeasureGroup.PLEDGES not in measure_groups:
            pledges = pledges.filter(is_active())
        tiers = staged["tiers"] if MeasureGroup.TIERS in measure_groups else None
        aggregates.append(
            aggregate_monthly_billings(
                pledges, staged["payment_transactions"], tiers, distinct_mrr
            )
        )
    if MeasureGroup.PAYMENTS in measure_groups:
        aggregates.append(aggregate_monthly_payments(staged["payment_transactions"]))
    if MeasureGroup.CONTENT in measure_groups:
        aggregates.append(aggregate_monthly_content(staged["posts"]))
    if MeasureGroup.ENGAGEMENT in measure_groups:
        aggregates.append(aggregate_monthly_engagement(staged["engagement_events"]))
    return aggregates


def aggregate_all_activity(staged: Tables) -> DataFrame:
    """Combine all measure groups into one table, with nulls where a group has no activity."""
    activity = union_all(aggregate_activity_by_group(staged, distinct_mrr=True))
    return activity.groupBy(*CREATOR_MONTH_KEYS).agg(
        *sum_columns(*activity.drop(*CREATOR_MONTH_KEYS).columns)
    )


def aggregate_monthly_billings(
    pledges: DataFrame,
    transactions: DataFrame,
    tiers: DataFrame | None = None,
    distinct_mrr: bool = True,
) -> DataFrame:
    """Aggregate patrons and MRR for pledges with a transaction in the month, by pledge creator.

    The mart's definition has two caveats. A pledge's amount is counted once per transaction row of
    any type, so a retry doubles it. Pledges are also classified by their current status, even in
    past months; use `operators.balances` for a point-in-time view.

    If `distinct_mrr` is set, also compute MRR with each pledge counted once. This requires an extra
    shuffle to count transactions per pledge and month.
    """
    segment_conditions = {
        "active_patrons": is_active(),
        "new_patrons": F.col("is_first_pledge"),
        "churned_patrons": has_churned(),
    }
    if tiers is not None:
        rank = F.col("tier_rank")
        segment_conditions |= dict(
            zip(TIER_COUNT_COLUMNS, (rank == 1, rank == 2, rank >= 3), strict=True)
        )
        pledges = join_lookup(
            pledges, tiers.select("tier_id", "tier_rank"), ["tier_id"], "left"
        )

    # Pack each pledge's segment flags into a bitmask so they are shuffled as a single column.
    bitmask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(segment_conditions.values())
    )
    segment_flags = {
        name: F.bit_get("classes", F.lit(bit))
        for bit, name in enumerate(segment_conditions)
    }
    pledge_terms = pledges.withColumns(
        {"amount": to_cents("pledge_amount_usd"), "classes": bitmask}
    )

    billings = transactions.select("pledge_id", _month_start_date("transaction_at"))
    if distinct_mrr:
        billings = (
            billings.groupBy(*billings.columns).count().join(pledge_terms, "pledge_id")
        )
    else:
        billings = join_lookup(billings, pledge_terms, ["pledge_id"]).withColumn(
            "count", F.lit(1)
        )
    billed_cents = F.col("amount") * F.col("count")
    agg_exprs = {
        "gross_mrr_cents": F.sum(billed_cents * segment_flags["active_patrons"]),
        "new_mrr_cents": F.sum(billed_cents * segment_flags["new_patrons"]),
        "churned_mrr_cents": F.sum(billed_cents * segment_flags["churned_patrons"]),
        "distinct_mrr_cents": F.sum(F.col("amount") * segment_flags["active_patrons"]),
        "billed_cents": F.sum(billed_cents),
        "billings": F.sum("count"),
    }
    if not distinct_mrr:
        del agg_exprs["distinct_mrr_cents"]
    patron_totals = billings.groupBy(*CREATOR_MONTH_KEYS, "patron_id").agg(
        F.bit_or("classes").alias("classes"), *alias_columns(agg_exprs)
    )
    return patron_totals.groupBy(*CREATOR_MONTH_KEYS).agg(
        F.count("*").alias("total_patrons"),
        *(F.sum(flag).alias(name) for name, flag in segment_flags.items()),
        *sum_columns(*agg_exprs),
    )


def aggregate_monthly_payments(transactions: DataFrame) -> DataFrame:
    """Aggregate monthly collections and declines by transaction creator, in batch or streaming.

    Refunds and chargebacks are not pledge payments, so they are excluded rather than subtracted.
    """
    return aggregate_transactions(transactions.filter(is_payment()))


def aggregate_transactions(transactions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the `aggregate_monthly_payments` measures over transactions of any type."""
    succeeded = has_succeeded()
    failed = has_failed()
    gross_cents = to_cents("gross_amount_usd")
    return transactions.groupBy(
        "creator_id", _month_start_date("transaction_at"), *extra_keys
    ).agg(
        sum_if(succeeded, gross_cents).alias("gross_revenue_cents"),
        sum_if(succeeded, to_cents("platform_fee_usd")).alias("platform_fees_cents"),
        sum_if(succeeded, to_cents("processing_fee_usd")).alias(
            "processing_fees_cents"
        ),
        sum_if(succeeded, to_cents("net_amount_usd")).alias(
            "net_creator_earnings_cents"
        ),
        F.count_if(succeeded).alias("successful_transactions"),
        F.count_if(failed).alias("failed_transactions"),
        sum_if(failed, gross_cents).alias("declined_amount_cents"),
    )


def aggregate_monthly_content(posts: DataFrame) -> DataFrame:
    """Count distinct posts by creator and publication month, excluding drafts."""
    access_type = F.col("content_access_type")
    published_posts = posts.filter(F.isnotnull("published_at"))
    distinct_posts = published_posts.groupBy(
        "creator_id", _month_start_date("published_at"), "post_id"
    ).agg(
        F.bool_or(access_type == "paywalled").alias("is_paywalled"),
        F.bool_or(access_type == "free").alias("is_free"),
    )
    return distinct_posts.groupBy(*CREATOR_MONTH_KEYS).agg(
        F.count("*").alias("posts_published"),
        F.count_if("is_paywalled").alias("paywalled_posts"),
        F.count_if("is_free").alias("free_posts"),
    )


def aggregate_monthly_engagement(events: DataFrame) -> DataFrame:
    """Aggregate events by type, engagement score and distinct patrons, including non-members."""
    event_type = F.col("event_type")
    agg_exprs = {
        "total_views": F.count_if(event_type == "view"),
        "total_likes": F.count_if(event_type == "like"),
        "total_comments": F.count_if(event_type == "comment"),
        "total_engagement_score": F.sum("engagement_weight"),
    }
    patron_totals = events.groupBy(
        "creator_id", _month_start_date("event_at"), "patron_id"
    ).agg(*alias_columns(agg_exprs))
    return patron_totals.groupBy(*CREATOR_MONTH_KEYS).agg(
        F.count("*").alias("engaged_patrons"), *sum_columns(*agg_exprs)
    )


def with_previous_billings(billings: DataFrame) -> DataFrame:
    """Add `prev_mrr_cents` and `prev_patrons` from the creator's previous billed month.

    This may not be the previous calendar month. Both columns are null in months without billings.
    """
    creator_window = Window.partitionBy("creator_id").orderBy("month_start_date")
    preceding_window = creator_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_previous_value(measure: str) -> Column:
        return F.when(
            F.isnotnull(measure),
            F.last(measure, ignorenulls=True).over(preceding_window),
        )

    return billings.withColumns(
        {
            "prev_mrr_cents": get_previous_value("gross_mrr_cents"),
            "prev_patrons": get_previous_value("active_patrons"),
        }
    )


def average_pledge() -> Column:
    """Return the transaction-weighted mean pledge in dollars from `aggregate_monthly_billings`."""
    return rounded_ratio("billed_cents", F.col("billings") * 100, places=6, digits=16)


def monthly_pledge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patrons and MRR per creator and billed month, with the prior billed month's values.

    Unlike the mart, this includes creator ids that have no account. `distinct_mrr_usd` counts
    each active pledge once, which shows how much retries and refunds inflate gross MRR.
    """
    staged = load_staged_tables(spark, data_dir)
    billings = aggregate_monthly_billings(
        staged["pledges"], staged["payment_transactions"], staged["tiers"]
    )
    return with_previous_billings(billings).select(
        *CREATOR_MONTH_KEYS,
        "total_patrons",
        "active_patrons",
        "new_patrons",
        "churned_patrons",
        *TIER_COUNT_COLUMNS,
        to_dollars("gross_mrr_cents").alias("gross_mrr_usd"),
        to_dollars("new_mrr_cents").alias("new_mrr_usd"),
        to_dollars("churned_mrr_cents").alias("churned_mrr_usd"),
        to_dollars("distinct_mrr_cents").alias("distinct_mrr_usd"),
        average_pledge().alias("avg_pledge_amount_usd"),
        to_dollars_or_null("prev_mrr_cents").alias("prev_mrr"),
        "prev_patrons",
    )


def _month_start_date(timestamp_column: str) -> Column:
    return month_start(timestamp_column).alias("month_start_date")
