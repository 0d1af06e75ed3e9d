-- The platform's KPIs per month.
SELECT
    month_start_date,
    sum(mart.gross_mrr_usd)::DECIMAL(20, 2) AS gross_mrr_usd,
    sum(active_patrons)::BIGINT AS active_patrons,
    sum(net_creator_earnings_usd)::DECIMAL(20, 2) AS net_creator_earnings_usd,
    100 * sum(platform_fees_usd) / nullif(sum(gross_revenue_usd), 0) AS take_rate_pct,
    100 * sum(gross_revenue_usd) / nullif(sum(mart.gross_mrr_usd), 0) AS collection_rate_pct,
    avg(patron_engagement_rate_pct) AS patron_engagement_rate_pct
FROM ${creator_monthly_performance} AS mart
GROUP BY month_start_date
