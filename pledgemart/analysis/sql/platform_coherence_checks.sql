-- Three platform figures beside their targets.
WITH months AS (
    SELECT
        month_start_date,
        sum(opening_amount) AS opening_mrr,
        sum(closing_amount) AS closing_mrr,
        avg(100 * (NOT at_close)::INT) FILTER (at_opening) AS churn
    FROM ${pledge_months}
    WHERE reported
    GROUP BY ALL
)
SELECT
    'mrr_growth' AS check_name,
    100 * ifnull(sum(closing_mrr) FILTER (month_start_date = '2024-12-01'), 0)
        / nullif(sum(opening_mrr) FILTER (month_start_date = '2023-01-01'), 0) - 100
        AS measured_pct,
    50 AS target_low,
    50 AS target_high
FROM months
UNION ALL SELECT 'monthly_churn', avg(churn), 6, 8 FROM months
UNION ALL SELECT 'payment_success', avg(100 * (transaction_status = 'succeeded')::INT), 92, 92
FROM ${payment_attempts}
