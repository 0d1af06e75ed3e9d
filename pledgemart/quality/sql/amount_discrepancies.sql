-- Transaction rows whose shares miss the gross by more than a cent.
SELECT
    transaction_id,
    gross_amount_usd,
    (platform_fee_usd + processing_fee_usd + net_amount_usd)::DECIMAL(20, 2) AS calculated_gross,
    (gross_amount_usd - calculated_gross)::DECIMAL(20, 2) AS discrepancy
FROM payment_transactions
WHERE discrepancy NOT BETWEEN -0.01 AND 0.01
