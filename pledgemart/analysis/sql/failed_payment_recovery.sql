-- Bills that fail at the first attempt, and those paid within 168 hours of it.
WITH attempts AS ${payment_attempts}, earliest AS (
    SELECT *, date_trunc('month', transaction_at)::DATE AS month_start_date
    FROM attempts
    QUALIFY rank() OVER (PARTITION BY pledge_id, month_start_date ORDER BY transaction_at) = 1
), billed AS (
    SELECT pledge_id, month_start_date, transaction_at AS first_at, bool_and(declined) AS failed
    FROM earliest
    GROUP BY ALL
), judged AS (
    SELECT *, failed AND EXISTS (
        FROM attempts AS a
        WHERE a.pledge_id = billed.pledge_id AND NOT declined
            AND transaction_at > first_at AND transaction_at <= first_at + INTERVAL 168 HOURS
    ) AS paid_later
    FROM billed
)
SELECT
    month_start_date,
    count(*) AS bills,
    count(*) FILTER (failed) AS first_failures,
    count(*) FILTER (paid_later) AS recovered,
    100 * first_failures / bills AS first_failure_pct,
    100 * recovered / nullif(first_failures, 0) AS recovery_pct
FROM judged
GROUP BY month_start_date
