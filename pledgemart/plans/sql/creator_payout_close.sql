-- Every close from scratch: the state of each transaction that is known then, summed per creator.
WITH months AS (
    SELECT range::DATE AS month_start_date, range + INTERVAL 1 MONTH AS closes_at
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)
), known AS (
    SELECT
        creator_id,
        month_start_date,
        transaction_at >= month_start_date AS on_time,
        if(transaction_type = 'pledge_payment' AND transaction_status = 'succeeded',
            ifnull(net_amount_usd, 0), 0) AS earned,
        if(transaction_type IN ('refund', 'chargeback')
            AND transaction_status IN ('succeeded', 'refunded'),
            abs(ifnull(net_amount_usd, 0)), 0) AS reversed
    FROM payment_transactions
    JOIN months ON transaction_at < closes_at AND ifnull(_loaded_at <= closes_at, true)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, month_start_date
        ORDER BY _loaded_at DESC, pledge_id DESC, patron_id DESC, creator_id DESC,
            transaction_type DESC, transaction_status DESC, gross_amount_usd DESC,
            platform_fee_usd DESC, processing_fee_usd DESC, net_amount_usd DESC,
            payment_method DESC, failure_reason DESC, transaction_at DESC
    ) = 1
), totals AS (
    SELECT
        creator_id,
        month_start_date,
        ifnull(sum(earned) FILTER (on_time), 0) AS earned_usd,
        ifnull(sum(reversed) FILTER (on_time), 0) AS reversed_usd,
        ifnull(sum(earned - reversed), 0) AS total
    FROM (SELECT DISTINCT creator_id FROM known) CROSS JOIN months
    LEFT JOIN known USING (creator_id, month_start_date)
    GROUP BY ALL
), paid AS (
    SELECT *, greatest(max(total) OVER (PARTITION BY creator_id ORDER BY month_start_date), 0) AS paid
    FROM totals
)
SELECT
    creator_id,
    month_start_date,
    earned_usd,
    reversed_usd,
    total - lag(total, 1, 0) OVER closes - earned_usd + reversed_usd AS adjustment_usd,
    paid - lag(paid, 1, 0) OVER closes AS payout_usd,
    total - paid AS carried_usd
FROM paid
WINDOW closes AS (PARTITION BY creator_id ORDER BY month_start_date)
QUALIFY earned_usd <> 0 OR reversed_usd <> 0 OR adjustment_usd <> 0 OR payout_usd <> 0
    OR carried_usd <> 0
