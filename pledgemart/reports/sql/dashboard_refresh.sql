-- The figures of the four dashboards per month and category.
SELECT
    month_start_date,
    creator_category,
    sum(mart.gross_mrr_usd)::DECIMAL(20, 2) AS gross_mrr_usd,
    sum(active_patrons)::BIGINT AS active_patrons,
    sum(gross_revenue_usd)::DECIMAL(20, 2) AS gross_revenue_usd,
    first(creator_id ORDER BY mart.gross_mrr_usd DESC, creator_id) AS top_creator_id,
    max(mart.gross_mrr_usd) AS top_creator_mrr_usd,
    round(avg(patron_churn_rate_pct)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_churn_rate,
    round(avg(decline_rate_pct)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_decline_rate,
    round(avg(collection_rate_pct)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_collection_rate,
    sum(COLUMNS('^total_(views|likes|comments)$'))::BIGINT
FROM ${creator_monthly_performance} AS mart
GROUP BY month_start_date, creator_category
