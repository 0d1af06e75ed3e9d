-- Transaction rows by day of the month.
SELECT
    range::INT AS day_of_month,
    count(transaction_id) AS tx_count,
    ifnull(sum(gross_amount_usd), 0)::DECIMAL(20, 2) AS gross_usd,
    100 * tx_count / nullif(sum(tx_count) OVER (), 0) AS share_pct,
    100 * sum(tx_count) OVER (ORDER BY range) / nullif(sum(tx_count) OVER (), 0)
        AS cumulative_share_pct
FROM range(1, 32) LEFT JOIN payment_transactions ON day(transaction_at) = range
GROUP BY range
