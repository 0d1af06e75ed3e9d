-- Charged and expected platform fees per plan and month.
WITH fees AS (
    SELECT
        ifnull(creators.plan_type, 'pro') AS plan,
        date_trunc('month', transaction_at)::DATE AS month_start_date,
        ifnull(platform_fee_usd, 0) AS charged,
        round(gross_amount_usd * (MAP {'lite': 0.05, 'pro': 0.08, 'premium': 0.12})[plan], 2)
            AS expected
    FROM payment_transactions JOIN creators USING (creator_id)
    WHERE transaction_type = 'pledge_payment' AND transaction_status = 'succeeded'
)
SELECT
    plan AS plan_type,
    month_start_date,
    count(*) AS payment_count,
    sum(charged)::DECIMAL(20, 2) AS charged_fees_usd,
    sum(expected)::DECIMAL(20, 2) AS expected_fees_usd,
    sum((charged > expected + 0.01)::INT)::BIGINT AS overcharged,
    sum((charged < expected - 0.01)::INT)::BIGINT AS undercharged
FROM fees
GROUP BY ALL
