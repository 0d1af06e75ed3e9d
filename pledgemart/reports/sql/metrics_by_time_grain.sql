-- The headline metrics per month, quarter and year, overall and by each dimension.
SELECT
    grain,
    date_trunc(grain, month_start_date)::DATE AS period_start,
    dimension,
    CASE dimension
        WHEN 'category' THEN creator_category
        WHEN 'plan' THEN plan_type
        WHEN 'country' THEN creator_country
    END AS dimension_value,
    sum(gross_mrr_usd)::DECIMAL(20, 2) AS platform_total_mrr,
    sum(gross_revenue_usd)::DECIMAL(20, 2) AS total_revenue,
    sum(platform_fees_usd)::DECIMAL(20, 2) AS total_platform_fees,
    100 * total_platform_fees / nullif(total_revenue, 0) AS platform_take_rate
FROM
    ${creator_monthly_performance},
    unnest(['month', 'quarter', 'year']) AS grains (grain),
    unnest(['all', 'category', 'plan', 'country']) AS dimensions (dimension)
GROUP BY grain, period_start, dimension, dimension_value
