-- Transaction rows per status.
SELECT
    transaction_status,
    count(*) AS tx_count,
    sum(gross_amount_usd)::DECIMAL(20, 2) AS total_amount
FROM payment_transactions
GROUP BY ALL
