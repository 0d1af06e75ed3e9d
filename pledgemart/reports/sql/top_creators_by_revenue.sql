-- The twenty creator names with the most revenue.
SELECT
    creator_name,
    sum(gross_revenue_usd)::DECIMAL(20, 2) AS total_revenue,
    sum(active_patrons)::BIGINT AS total_patrons
FROM ${creator_monthly_performance}
GROUP BY creator_name
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, creator_name) <= 20
