-- Each day from 2020 to 2030 with its revenue and that of the same day of the month before.
WITH paid AS (
    SELECT transaction_at::DATE AS paid_on, count(*) AS payments, sum(gross_amount_usd) AS revenue
    FROM payment_transactions
    WHERE transaction_type = 'pledge_payment' AND transaction_status = 'succeeded'
    GROUP BY ALL
), days AS (
    SELECT range::DATE AS today, (range - INTERVAL 1 MONTH)::DATE AS earlier
    FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
)
SELECT
    today AS full_date,
    dayname(today) AS day_name,
    isodow(today) >= 6 AS is_weekend,
    day(today) = 1 AS is_month_start,
    ifnull(now.payments, 0) AS payment_count,
    ifnull(now.revenue, 0)::DECIMAL(20, 2) AS revenue_usd,
    if(day(earlier) = day(today) AND year(earlier) >= 2020, ifnull(past.revenue, 0), NULL)::DECIMAL(20, 2)
        AS month_before_usd,
    100 * (revenue_usd - month_before_usd) / nullif(greatest(month_before_usd, 0), 0) AS change_pct
FROM days
LEFT JOIN paid AS now ON now.paid_on = today
LEFT JOIN paid AS past ON past.paid_on = earlier
