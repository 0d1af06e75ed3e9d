-- Failed payments without a success of the same pledge in the 168 hours after them.
WITH payments AS (FROM payment_transactions WHERE transaction_type = 'pledge_payment')
SELECT
    pledge_id,
    transaction_id,
    transaction_at::TIMESTAMP AS failed_at,
    max(gross_amount_usd) AS amount_usd,
    if(
        (SELECT max(transaction_at) FROM payments) > transaction_at + INTERVAL 168 HOURS,
        'expired',
        'waiting'
    ) AS state
FROM payments AS failure
WHERE transaction_status = 'failed' AND NOT EXISTS (
    FROM payments AS retry
    WHERE retry.pledge_id = failure.pledge_id AND retry.transaction_status = 'succeeded'
        AND retry.transaction_at > failure.transaction_at
        AND retry.transaction_at <= failure.transaction_at + INTERVAL 168 HOURS
)
GROUP BY pledge_id, transaction_id, transaction_at
