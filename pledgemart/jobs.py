"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pledgemart.analysis import (
    audiences,
    churn,
    engagement,
    monthly_causes,
    mrr,
    payments,
    post_reach,
    profiles,
    root_cause,
)
from pledgemart.forecasting import churn_model, features, projection, revenue
from pledgemart.models import activity, mart, staging
from pledgemart.plans import (
    build,
    csv_load,
    incremental,
    payouts,
    pledge_changes,
    raw_layer,
    sign_off,
)
from pledgemart.quality import column_tests, freshness, integrity, reconciliation
from pledgemart.reports import adhoc, dashboards, health, metrics, standard
from pledgemart.streaming import engagement as engagement_streams
from pledgemart.streaming import payments as payment_streams
from pledgemart.streaming import pledges as pledge_streams

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "warehouse": (
        csv_load.csv_raw_load,
        csv_load.csv_transactions_load,
        raw_layer.raw_layer_build,
        raw_layer.raw_layout_optimize,
        build.csv_to_mart_run,
        build.daily_build,
        incremental.mart_incremental_refresh,
        pledge_changes.pledge_upsert,
        pledge_changes.pledge_history,
        payouts.creator_payout_close,
        sign_off.warehouse_reconciliation,
    ),
    "models": (
        staging.stg_creators,
        staging.stg_patrons,
        staging.stg_tiers,
        staging.stg_pledges,
        staging.stg_transactions,
        staging.stg_posts,
        staging.stg_engagement_events,
        activity.monthly_pledge_metrics,
        mart.creator_monthly_performance,
    ),
    "reports": (
        metrics.metrics_by_dimension,
        metrics.metrics_by_time_grain,
        metrics.metrics_gap_filled,
        metrics.mart_rollup_declared,
        health.creator_kpis,
        health.kpi_summary,
        health.health_bands,
        health.health_alerts,
        dashboards.dashboard_refresh,
        standard.top_creators_by_revenue,
        standard.top_creators_latest_month,
        standard.high_performing_creators,
        standard.monthly_platform_trends,
        standard.churn_by_category,
        standard.take_rate_by_plan,
        standard.payment_success_by_month,
        standard.engagement_by_category,
        standard.pledge_status_distribution,
        standard.transaction_status_summary,
        standard.table_row_counts,
        adhoc.adhoc_analysis,
    ),
    "quality": (
        column_tests.data_test_suite,
        column_tests.stored_test_failures,
        freshness.source_freshness,
        integrity.orphaned_pledges,
        integrity.foreign_key_audit,
        integrity.required_column_audit,
        integrity.first_pledge_consistency,
        integrity.row_rule_violations,
        integrity.events_outside_pledges,
        reconciliation.amount_discrepancies,
        reconciliation.fee_rate_audit,
        reconciliation.transaction_pledge_mismatch,
        reconciliation.lifetime_spend_reconciliation,
    ),
    "analysis": (
        profiles.creator_mix,
        profiles.tier_mix,
        profiles.tier_price_audit,
        profiles.patron_value_mix,
        profiles.seasonality_index,
        profiles.revenue_concentration,
        profiles.approx_earnings_percentiles,
        profiles.platform_coherence_checks,
        payments.billing_day_share,
        payments.daily_revenue_calendar,
        payments.failed_payment_recovery,
        payments.decline_rate_anomalies,
        payments.payment_reversals,
        mrr.mrr_bridge,
        mrr.growth_by_size_band,
        mrr.mrr_change_drivers,
        mrr.category_mrr_drops,
        mrr.creator_departures,
        mrr.daily_live_pledges,
        churn.churn_reason_mix,
        churn.churn_by_tenure,
        churn.cohort_retention,
        churn.churn_by_posting_cadence,
        churn.seasonal_churn_spikes,
        engagement.engagement_by_post_type,
        engagement.engagement_by_tier_rank,
        engagement.engagement_churn_correlation,
        engagement.approx_audience_reach,
        audiences.creator_audience_overlap,
        audiences.creator_audience_groups,
        audiences.creator_ramp_up,
        audiences.viral_creator_spikes,
        root_cause.kpi_root_cause_search,
        monthly_causes.mrr_churn_root_causes,
        post_reach.post_audience_reach,
    ),
    "forecasting": (
        features.churn_features,
        churn_model.churn_prediction,
        revenue.revenue_forecast,
        projection.mrr_projection,
    ),
    "streaming": (
        payment_streams.stream_transaction_ingest,
        payment_streams.stream_creator_revenue,
        payment_streams.stream_decline_monitor,
        payment_streams.stream_unrecovered_payments,
        engagement_streams.stream_creator_engagement,
        engagement_streams.stream_engagement_sessions,
        pledge_streams.stream_current_mrr,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
