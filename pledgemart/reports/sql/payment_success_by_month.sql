-- Payment outcomes per mart month.
SELECT
    month_start_date,
    sum(successful_transactions)::BIGINT AS successful,
    sum(failed_transactions)::BIGINT AS failed,
    round((100 * successful / nullif(successful + failed, 0))::DECIMAL(28, 10), 2)::DECIMAL(20, 2)
        AS success_rate_pct
FROM ${creator_monthly_performance}
GROUP BY month_start_date
