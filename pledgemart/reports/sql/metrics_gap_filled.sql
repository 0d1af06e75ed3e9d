-- Revenue metrics for every category and every month of the time spine.
SELECT
    spine.month::DATE AS report_month,
    category,
    count(creator_id) AS creator_count,
    ifnull(sum(gross_revenue_usd), 0)::DECIMAL(20, 2) AS total_revenue,
    ifnull(sum(platform_fees_usd), 0)::DECIMAL(20, 2) AS total_platform_fees,
    100 * total_platform_fees / nullif(total_revenue, 0) AS platform_take_rate
FROM (
    SELECT category, unnest(range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 MONTH)) AS month
    FROM (SELECT DISTINCT category FROM creators)
) AS spine
LEFT JOIN ${creator_monthly_performance}
    ON month_start_date = spine.month AND creator_category IS NOT DISTINCT FROM category
GROUP BY report_month, category
