-- Pledge payments that succeeded or failed.
SELECT *, transaction_status = 'failed' AS declined
FROM payment_transactions
WHERE transaction_type = 'pledge_payment' AND transaction_status IN ('succeeded', 'failed')
