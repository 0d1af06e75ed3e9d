-- The graded rates of each creator-month.
SELECT
    creator_id,
    month_start_date,
    patron_churn_rate_pct,
    collection_rate_pct,
    decline_rate_pct,
    CASE
        WHEN patron_churn_rate_pct < 5 THEN 'healthy'
        WHEN patron_churn_rate_pct <= 10 THEN 'warning'
        WHEN patron_churn_rate_pct > 10 THEN 'critical'
    END AS churn_band,
    CASE
        WHEN collection_rate_pct > 95 THEN 'healthy'
        WHEN collection_rate_pct >= 90 THEN 'warning'
        WHEN collection_rate_pct < 90 THEN 'critical'
    END AS collection_band,
    CASE
        WHEN decline_rate_pct < 10 THEN 'healthy'
        WHEN decline_rate_pct <= 15 THEN 'warning'
        WHEN decline_rate_pct > 15 THEN 'critical'
    END AS decline_band
FROM ${creator_monthly_performance}
