-- Pledge measures over every transaction row that has a pledge, with the previous row's values.
WITH billed AS (
    SELECT
        pledges.creator_id,
        date_trunc('month', transaction_at)::DATE AS month_start_date,
        pledges.patron_id AS patron,
        pledge_amount_usd AS amount,
        pledge_status = 'active' AS active,
        pledge_status = 'churned' AS churned,
        is_first_pledge AS is_new,
        tier_rank,
        row_number() OVER (PARTITION BY pledge_id, date_trunc('month', transaction_at)) AS nth
    FROM payment_transactions
    JOIN pledges USING (pledge_id)
    LEFT JOIN tiers USING (tier_id)
), totals AS (
    SELECT
        creator_id,
        month_start_date,
        count(DISTINCT patron) AS total_patrons,
        count(DISTINCT patron) FILTER (active) AS active_patrons,
        count(DISTINCT patron) FILTER (is_new) AS new_patrons,
        count(DISTINCT patron) FILTER (churned) AS churned_patrons,
        count(DISTINCT patron) FILTER (tier_rank = 1) AS tier_1_patrons,
        count(DISTINCT patron) FILTER (tier_rank = 2) AS tier_2_patrons,
        count(DISTINCT patron) FILTER (tier_rank > 2) AS tier_3_plus_patrons,
        sum(if(active, amount, 0))::DECIMAL(20, 2) AS gross_mrr_usd,
        sum(if(is_new, amount, 0))::DECIMAL(20, 2) AS new_mrr_usd,
        sum(if(churned, amount, 0))::DECIMAL(20, 2) AS churned_mrr_usd,
        sum(if(active AND nth = 1, amount, 0))::DECIMAL(20, 2) AS distinct_mrr_usd,
        round(avg(amount)::DECIMAL(28, 11), 6)::DECIMAL(16, 6) AS avg_pledge_amount_usd
    FROM billed
    GROUP BY ALL
)
SELECT
    *,
    lag(gross_mrr_usd) OVER months AS prev_mrr,
    lag(active_patrons) OVER months AS prev_patrons
FROM totals
WINDOW months AS (PARTITION BY creator_id ORDER BY month_start_date)
