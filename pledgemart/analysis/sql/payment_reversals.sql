-- Per month: revenue, and the refunds and chargebacks that went through, each id once.
WITH settled AS (
    SELECT
        transaction_type AS kind,
        date_trunc('month', min(transaction_at))::DATE AS month_start_date,
        max(if(kind = 'pledge_payment', gross_amount_usd, abs(gross_amount_usd))) AS amount
    FROM payment_transactions
    WHERE (transaction_type = 'pledge_payment' AND transaction_status = 'succeeded')
        OR (
            transaction_type IN ('refund', 'chargeback')
            AND transaction_status IN ('succeeded', 'refunded')
        )
    GROUP BY transaction_id, transaction_type
)
SELECT
    month_start_date,
    sum(if(kind = 'pledge_payment', amount, 0))::DECIMAL(20, 2) AS collected_usd,
    count(*) FILTER (kind = 'refund') AS refunds,
    sum(if(kind = 'refund', amount, 0))::DECIMAL(20, 2) AS refunded_usd,
    count(*) FILTER (kind = 'chargeback') AS chargebacks,
    sum(if(kind = 'chargeback', amount, 0))::DECIMAL(20, 2) AS charged_back_usd,
    100 * (refunded_usd + charged_back_usd) / nullif(collected_usd, 0) AS reversed_pct
FROM settled
GROUP BY month_start_date
