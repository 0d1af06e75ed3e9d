-- The example question: revenue by category and by whether the first pledge came within 90 days.
SELECT
    category,
    days_to_first_pledge <= 90 AS fast_start,
    count(*) AS creator_count,
    sum((SELECT count(*) FROM tiers WHERE tiers.creator_id = staged.creator_id))::BIGINT
        AS tier_count,
    sum(revenue)::DECIMAL(20, 2) AS revenue_usd
FROM ${stg_creators} AS staged
JOIN (
    SELECT creator_id, sum(gross_revenue_usd) AS revenue
    FROM ${creator_monthly_performance}
    GROUP BY ALL
) USING (creator_id)
GROUP BY category, fast_start
