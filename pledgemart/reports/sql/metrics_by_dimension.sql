-- The declared metrics by month, category, plan and country.
SELECT
    month_start_date AS report_month,
    creator_category AS category,
    plan_type AS plan,
    creator_country AS country,
    sum(gross_mrr_usd)::DECIMAL(20, 2) AS platform_total_mrr,
    sum(active_patrons)::BIGINT AS patrons,
    sum(gross_revenue_usd)::DECIMAL(20, 2) AS total_revenue,
    sum(platform_fees_usd)::DECIMAL(20, 2) AS total_platform_fees,
    sum(net_creator_earnings_usd)::DECIMAL(20, 2) AS earnings,
    100 * total_platform_fees / nullif(total_revenue, 0) AS platform_take_rate
FROM ${creator_monthly_performance}
GROUP BY report_month, category, plan, country
