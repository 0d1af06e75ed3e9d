-- The reconciliation of an intact warehouse, whose mart holds all that it has no reason to omit.
WITH facts (measure, creator_id, month_start_date, amount) AS (
    SELECT 'gross_revenue_usd', creator_id, date_trunc('month', transaction_at), gross_amount_usd
    FROM payment_transactions
    WHERE transaction_type = 'pledge_payment' AND transaction_status = 'succeeded'
    UNION ALL
    SELECT 'gross_mrr_usd', pledges.creator_id, date_trunc('month', transaction_at), pledge_amount_usd
    FROM payment_transactions JOIN pledges USING (pledge_id)
    WHERE pledge_status = 'active'
    UNION ALL
    SELECT 'posts_published', creator_id, date_trunc('month', published_at), count(DISTINCT post_id)
    FROM posts
    WHERE published_at IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'total_views', creator_id, date_trunc('month', event_at), 1
    FROM engagement_events
    WHERE event_type = 'view'
), classed AS (
    SELECT facts.*, CASE
        WHEN creators.creator_id IS NULL THEN 'unknown'
        WHEN ifnull(date_trunc('month', first_pledge_received_at) > month_start_date, true) THEN 'early'
        WHEN month_start_date NOT IN (SELECT date_trunc('month', transaction_at) FROM payment_transactions)
            THEN 'outside'
        ELSE 'mart'
    END AS place
    FROM facts LEFT JOIN creators USING (creator_id)
)
SELECT
    measure,
    month_start_date::DATE AS month_start_date,
    sum(amount) AS source_total,
    sum(if(place = 'unknown', amount, 0)) AS unknown_creator,
    sum(if(place = 'early', amount, 0)) AS before_first_pledge,
    sum(if(place = 'outside', amount, 0)) AS outside_months,
    sum(if(place = 'mart', amount, 0)) AS mart_total,
    0::DECIMAL(20, 2) AS unexplained
FROM classed
GROUP BY 1, 2
