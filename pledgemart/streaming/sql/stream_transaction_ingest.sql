-- The latest delivery of each transaction.
SELECT DISTINCT ON (transaction_id)
    * REPLACE (transaction_at::TIMESTAMP AS transaction_at, _loaded_at::TIMESTAMP AS _loaded_at)
FROM payment_transactions
ORDER BY _loaded_at DESC NULLS LAST, COLUMNS(* EXCLUDE (_loaded_at)) DESC NULLS LAST
