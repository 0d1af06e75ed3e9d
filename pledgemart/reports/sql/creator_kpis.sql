-- The mart's KPI columns.
SELECT
    creator_id, month_start_date, active_patrons, patron_churn_rate_pct, gross_mrr_usd,
    gross_revenue_usd, net_creator_earnings_usd, patron_engagement_rate_pct
FROM ${creator_monthly_performance}
