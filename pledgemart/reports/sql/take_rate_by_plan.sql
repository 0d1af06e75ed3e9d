-- Revenue, fees and take rate per plan.
SELECT
    plan_type,
    sum(gross_revenue_usd)::DECIMAL(20, 2) AS gross_revenue,
    sum(platform_fees_usd)::DECIMAL(20, 2) AS platform_fees,
    round((100 * platform_fees / nullif(gross_revenue, 0))::DECIMAL(28, 10), 2)::DECIMAL(20, 2)
        AS take_rate_pct
FROM ${creator_monthly_performance}
GROUP BY plan_type
