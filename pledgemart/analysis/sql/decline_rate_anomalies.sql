-- Each day's decline rate against the 28 days before it.
WITH tries AS (
    SELECT transaction_at::DATE AS day, declined, failure_reason FROM ${payment_attempts}
), days AS (
    SELECT day, count(*) AS attempts, count(*) FILTER (declined) AS failed FROM tries GROUP BY ALL
), compared AS (
    SELECT
        *,
        (
            SELECT sum(b.failed) / sum(b.attempts) FROM days AS b
            WHERE b.day BETWEEN d.day - 28 AND d.day - 1
        ) AS p,
        (
            SELECT failure_reason FROM tries AS t
            WHERE t.day = d.day AND declined AND failure_reason IS NOT NULL
            GROUP BY failure_reason ORDER BY count(*) DESC, failure_reason LIMIT 1
        ) AS top_failure_reason
    FROM days AS d
)
SELECT
    day AS transaction_date,
    attempts,
    failed,
    100 * failed / attempts AS decline_rate_pct,
    100 * p AS baseline_pct,
    (failed / attempts - p) / nullif(sqrt(p * (1 - p) / attempts), 0) AS z_score,
    ifnull(z_score > 3.09 AND decline_rate_pct > 15, false) AS is_anomaly,
    top_failure_reason
FROM compared
