-- Platform totals per mart month.
SELECT
    month_start_date,
    sum(gross_revenue_usd)::DECIMAL(20, 2) AS total_revenue,
    sum(platform_fees_usd)::DECIMAL(20, 2) AS total_platform_fees,
    sum(active_patrons)::BIGINT AS total_patrons,
    count(*) AS active_creators
FROM ${creator_monthly_performance}
GROUP BY ALL
