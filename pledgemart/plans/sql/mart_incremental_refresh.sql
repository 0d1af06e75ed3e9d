-- The full mart, compared with the one over the log rows loaded before December 2024.
WITH final_state AS ${creator_monthly_performance},
early_payments AS (FROM payment_transactions WHERE _loaded_at < '2024-12-01'),
early_posts AS (FROM posts WHERE _loaded_at < '2024-12-01'),
early_events AS (FROM engagement_events WHERE _loaded_at < '2024-12-01'),
first_state AS (
    WITH
        payment_transactions AS (FROM early_payments),
        posts AS (FROM early_posts),
        engagement_events AS (FROM early_events)
    SELECT
        creator_id,
        month_start_date,
        [gross_mrr_usd, mrr_change_usd, gross_revenue_usd, posts_published, engaged_patrons] AS was
    FROM ${creator_monthly_performance}
)
SELECT
    creator_id, month_start_date,
    gross_mrr_usd, mrr_change_usd, gross_revenue_usd, posts_published, engaged_patrons,
    CASE was = [gross_mrr_usd, mrr_change_usd, gross_revenue_usd, posts_published, engaged_patrons]
        WHEN true THEN 'unchanged'
        WHEN false THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM final_state LEFT JOIN first_state USING (creator_id, month_start_date)
