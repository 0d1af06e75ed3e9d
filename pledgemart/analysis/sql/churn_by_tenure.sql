-- Risk and survival by 30-day month of tenure.
WITH tenures AS (
    SELECT
        started_at,
        ended_at,
        unnest(range(1, (DATE '2025-01-01' - started_at::DATE) // 30 + 2))::INT AS k
    FROM pledges
    WHERE ifnull(ended_at >= started_at, true)
)
SELECT
    k AS tenure_month,
    count(*) AS at_risk,
    count(*) FILTER (ended_at < started_at + to_hours(720 * k)) AS ended,
    100 * ended / at_risk AS churn_pct,
    100 * product(1 - ended / at_risk) OVER (ORDER BY k) AS survival_pct,
    CASE WHEN k = 1 THEN 25 WHEN k <= 3 THEN 12 WHEN k <= 12 THEN 6 ELSE 3 END AS target_pct
FROM tenures
WHERE started_at + to_hours(720 * k) <= '2025-01-01'
    AND ifnull(ended_at >= started_at + to_hours(720 * (k - 1)), true)
GROUP BY k
