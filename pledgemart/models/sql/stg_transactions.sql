-- Transactions with month, day and fee rates. Quotients are doubles here, so they pass through a
-- wide decimal before rounding, which puts exact halves back in place.
SELECT
    * EXCLUDE (_loaded_at, collected) REPLACE (transaction_at::TIMESTAMP AS transaction_at),
    date_trunc('month', transaction_at)::TIMESTAMP AS transaction_month,
    transaction_at::DATE::TIMESTAMP AS transaction_date,
    round((100 * platform_fee_usd / collected)::DECIMAL(28, 10), 2)::DECIMAL(17, 2)
        AS platform_fee_rate_pct,
    round((100 * processing_fee_usd / collected)::DECIMAL(28, 10), 2)::DECIMAL(17, 2)
        AS processing_fee_rate_pct,
    (transaction_status = 'succeeded')::INT AS is_successful,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM (
    SELECT
        *,
        if(transaction_status = 'succeeded', nullif(greatest(gross_amount_usd, 0), 0), NULL)
            AS collected
    FROM payment_transactions
)
