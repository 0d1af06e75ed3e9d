-- Patrons who have paid more than their account records.
WITH payments AS (
    SELECT patron_id, max(gross_amount_usd) AS amount
    FROM payment_transactions
    WHERE transaction_type = 'pledge_payment' AND transaction_status = 'succeeded'
    GROUP BY patron_id, transaction_id
), sums AS (
    SELECT
        patron_id,
        ifnull(lifetime_spend_usd, 0)::DECIMAL(20, 2) AS recorded_usd,
        ifnull(sum(amount), 0)::DECIMAL(20, 2) AS paid_usd
    FROM patrons LEFT JOIN payments USING (patron_id)
    GROUP BY ALL
)
SELECT
    *,
    (paid_usd - recorded_usd)::DECIMAL(20, 2) AS shortfall_usd,
    ['casual', 'regular', 'high_value', 'whale'][
        1 + len([step FOR step IN [100, 500, 1000] IF recorded_usd >= step])
    ] AS recorded_tier,
    ['casual', 'regular', 'high_value', 'whale'][
        1 + len([step FOR step IN [100, 500, 1000] IF paid_usd >= step])
    ] AS paid_tier
FROM sums
WHERE recorded_usd < paid_usd
