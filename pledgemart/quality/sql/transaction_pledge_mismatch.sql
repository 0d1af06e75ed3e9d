-- Disagreements between transactions and their pledges, per month.
WITH checked AS (
    SELECT
        date_trunc('month', transaction_at)::DATE AS month_start_date,
        t.creator_id <> p.creator_id AS other_creator,
        t.patron_id <> p.patron_id AS other_patron,
        if(transaction_type = 'pledge_payment', gross_amount_usd - pledge_amount_usd, NULL) AS gap
    FROM payment_transactions AS t JOIN pledges AS p USING (pledge_id)
)
SELECT
    month_start_date,
    count(*) AS checked_rows,
    count(*) FILTER (other_creator) AS creator_mismatches,
    count(*) FILTER (other_patron) AS patron_mismatches,
    count(gap) AS payment_rows,
    count(*) FILTER (gap <> 0) AS amount_mismatches,
    ifnull(sum(gap), 0)::DECIMAL(20, 2) AS amount_gap_usd,
    100 * amount_mismatches / nullif(payment_rows, 0) AS amount_mismatch_pct
FROM checked
GROUP BY month_start_date
