-- Revenue and payment health per creator id and month with a pledge payment.
WITH payments AS (
    SELECT
        *,
        transaction_status = 'succeeded' AS paid,
        transaction_status = 'failed' AS declined
    FROM payment_transactions
    WHERE transaction_type = 'pledge_payment'
)
SELECT
    creator_id,
    date_trunc('month', transaction_at)::DATE AS month_start_date,
    ifnull(sum(gross_amount_usd) FILTER (paid), 0)::DECIMAL(20, 2) AS gross_revenue_usd,
    ifnull(sum(platform_fee_usd) FILTER (paid), 0)::DECIMAL(20, 2) AS platform_fees_usd,
    ifnull(sum(processing_fee_usd) FILTER (paid), 0)::DECIMAL(20, 2) AS processing_fees_usd,
    ifnull(sum(net_amount_usd) FILTER (paid), 0)::DECIMAL(20, 2) AS net_creator_earnings_usd,
    count(*) FILTER (paid) AS successful_transactions,
    count(*) FILTER (declined) AS failed_transactions,
    ifnull(sum(gross_amount_usd) FILTER (declined), 0)::DECIMAL(20, 2) AS declined_amount_usd,
    round(ifnull(avg(100 * declined::INT) FILTER (paid OR declined), 0)::DECIMAL(28, 10), 2)
        ::DECIMAL(20, 2) AS decline_rate_pct
FROM payments
GROUP BY ALL
