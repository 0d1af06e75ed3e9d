-- Twelve months of churn, applied step by step to every live pledge and every month's inflow.
WITH RECURSIVE money (creator_id, step, tenure, amount, is_inflow) AS (
    (
        SELECT
            creator_id, 0::BIGINT, date_diff('month', started_at::DATE, DATE '2025-01-01'),
            pledge_amount_usd::DOUBLE, false
        FROM pledges
        WHERE started_at < '2025-01-01' AND ifnull(ended_at >= '2025-01-01', true)
        UNION ALL
        SELECT creator_id, unnest(range(1, 13)), 1, sum(pledge_amount_usd) / 12, true
        FROM pledges
        WHERE year(started_at) = 2024
        GROUP BY creator_id
    )
    UNION ALL
    SELECT
        creator_id, step + 1, tenure + 1,
        amount * CASE
            WHEN tenure = 1 THEN 0.75
            WHEN tenure <= 3 THEN 0.88
            WHEN tenure <= 12 THEN 0.94
            ELSE 0.97
        END,
        is_inflow
    FROM money
    WHERE step < 12
)
SELECT
    creator_id,
    make_date(2025, step, 1) AS month_start_date,
    sum(amount) AS projected_mrr_usd,
    sum(if(is_inflow, 0, amount)) AS retained_mrr_usd
FROM money
WHERE step > 0
GROUP BY ALL
