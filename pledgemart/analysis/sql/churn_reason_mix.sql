-- Churned pledges by reason.
SELECT
    churn_reason,
    count(*) AS pledge_count,
    100 * pledge_count / sum(pledge_count) OVER () AS share_pct,
    sum(pledge_amount_usd)::DECIMAL(20, 2) AS lost_mrr_usd,
    avg(pledge_duration_days) AS avg_duration_days,
    (MAP {'voluntary': 55, 'payment_failed': 35, 'creator_removed': 10})[churn_reason] AS target_pct
FROM ${stg_pledges}
WHERE pledge_status = 'churned'
GROUP BY churn_reason
