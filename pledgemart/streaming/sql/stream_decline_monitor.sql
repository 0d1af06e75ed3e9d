-- Decline rates per payment method in day-long windows that start every six hours.
WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOURS, transaction_at::TIMESTAMP) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM ${payment_attempts}
)
SELECT
    window_start,
    payment_method,
    count(*) AS attempts,
    count(*) FILTER (declined) AS failed,
    sum(if(declined, gross_amount_usd, 0))::DECIMAL(20, 2) AS declined_amount_usd,
    round((100 * failed / attempts)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS decline_rate_pct,
    if(decline_rate_pct < 10, 'healthy', if(decline_rate_pct > 15, 'critical', 'warning'))
        AS decline_band
FROM windowed
GROUP BY window_start, payment_method
