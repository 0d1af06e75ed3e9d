"""The mart's column order and per-column metadata.

Roll-ups, KPI views and alerts read this metadata from the schema of their input mart, so changing
an aggregation or threshold here requires no downstream code changes.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

Metadata = dict[str, Any]


def get_column_metadata(mart: DataFrame, key: str) -> dict[str, Any]:
    """Return the metadata value for `key` by column name, skipping columns without it."""
    return {
        field.name: field.metadata[key]
        for field in mart.schema
        if key in field.metadata
    }


def _column_metadata(role: str, comment: str) -> Metadata:
    return {"role": role, "comment": comment}


def _sum_measure_metadata(unit: str, comment: str, **extra: Any) -> Metadata:
    return {
        **_column_metadata("measure", comment),
        "unit": unit,
        "aggregation": "sum",
        **extra,
    }


def _avg_measure_metadata(unit: str, comment: str, **extra: Any) -> Metadata:
    return {
        **_column_metadata("measure", comment),
        "unit": unit,
        "aggregation": "average",
        **extra,
    }


MART_COLUMNS = {
    "creator_month_key": _column_metadata(
        "primary_key", "Hash of creator and month, alike in every build"
    ),
    "creator_id": _column_metadata("foreign_key", "The creator"),
    "month_start_date": _column_metadata("date", "First day of the month"),
    "creator_name": _column_metadata("dimension", "Public name; not unique"),
    "creator_category": _column_metadata("dimension", "Main kind of content"),
    "plan_type": _column_metadata("dimension", "Plan that sets the platform fee"),
    "creator_country": _column_metadata("dimension", "Two-letter country"),
    "total_patrons": _sum_measure_metadata("patrons", "Patrons billed this month"),
    "active_patrons": _sum_measure_metadata(
        "patrons", "Billed on a pledge that is now active", kpi=True
    ),
    "new_patrons": _sum_measure_metadata("patrons", "Billed on a first pledge"),
    "churned_patrons": _sum_measure_metadata(
        "patrons", "Billed on a pledge that has since churned"
    ),
    "net_patron_change": _sum_measure_metadata(
        "patrons", "Active patrons less those of the billed month before"
    ),
    "patron_churn_rate_pct": _avg_measure_metadata(
        "percent",
        "Churned over the billed month before's active patrons",
        kpi=True,
        alert_above=10,
    ),
    "gross_mrr_usd": _sum_measure_metadata(
        "usd", "Active pledges' amounts, once per transaction", kpi=True
    ),
    "new_mrr_usd": _sum_measure_metadata(
        "usd", "First pledges' amounts, once per transaction"
    ),
    "churned_mrr_usd": _sum_measure_metadata(
        "usd", "Churned pledges' amounts, once per transaction"
    ),
    "mrr_change_usd": _sum_measure_metadata(
        "usd", "Gross MRR less that of the billed month before"
    ),
    "mrr_growth_rate_pct": _avg_measure_metadata(
        "percent", "MRR change over the billed month before's MRR"
    ),
    "gross_revenue_usd": _sum_measure_metadata(
        "usd", "Collected by successful payments", kpi=True
    ),
    "platform_fees_usd": _sum_measure_metadata(
        "usd", "The platform's share of the revenue"
    ),
    "processing_fees_usd": _sum_measure_metadata(
        "usd", "The processors' share of the revenue"
    ),
    "net_creator_earnings_usd": _sum_measure_metadata(
        "usd", "The creator's share of the revenue", kpi=True
    ),
    "collection_rate_pct": _avg_measure_metadata(
        "percent",
        "Revenue over gross MRR; null in a month without payments",
        alert_below=90,
    ),
    "successful_transactions": _sum_measure_metadata(
        "transactions", "Payments that succeeded"
    ),
    "failed_transactions": _sum_measure_metadata(
        "transactions", "Payments that failed"
    ),
    "declined_amount_usd": _sum_measure_metadata(
        "usd", "Amount of the failed payments"
    ),
    "decline_rate_pct": _avg_measure_metadata(
        "percent", "Failed over failed and successful", alert_above=15
    ),
    "tier_1_patrons": _sum_measure_metadata("patrons", "Billed in the lowest tier"),
    "tier_2_patrons": _sum_measure_metadata("patrons", "Billed in the second tier"),
    "tier_3_plus_patrons": _sum_measure_metadata("patrons", "Billed in a higher tier"),
    "avg_pledge_amount_usd": _avg_measure_metadata(
        "usd", "Mean pledge amount, weighted by transactions"
    ),
    "posts_published": _sum_measure_metadata("posts", "Posts of any access level"),
    "paywalled_posts": _sum_measure_metadata("posts", "Posts for all patrons"),
    "free_posts": _sum_measure_metadata("posts", "Public posts"),
    "total_views": _sum_measure_metadata("views", "View events"),
    "total_likes": _sum_measure_metadata("likes", "Like events"),
    "total_comments": _sum_measure_metadata("comments", "Comment events"),
    "engaged_patrons": _sum_measure_metadata(
        "patrons", "Patrons with any event, members or not"
    ),
    "total_engagement_score": _sum_measure_metadata(
        "points", "Events weighted by their type"
    ),
    "patron_engagement_rate_pct": _avg_measure_metadata(
        "percent",
        "Engaged over active patrons; may pass 100, and is null without events",
        kpi=True,
    ),
    "updated_at": _column_metadata("timestamp", "When the row was built"),
}
