-- Creators' monthly MRR growth by their size at the opening.
SELECT
    month_start_date,
    if(opening < 1000, 'emerging', if(opening < 10000, 'established', 'top_creator')) AS size_band,
    count(*) AS creator_count,
    sum(opening)::DECIMAL(20, 2) AS opening_mrr_usd,
    sum(closing)::DECIMAL(20, 2) AS closing_mrr_usd,
    avg(100 * (closing - opening) / opening) AS avg_growth_pct,
    stddev_samp(100 * (closing - opening) / opening) AS stddev_growth_pct
FROM (
    SELECT month_start_date, opening_mrr_usd AS opening, closing_mrr_usd AS closing
    FROM ${mrr_bridge}
)
WHERE opening > 0
GROUP BY ALL
