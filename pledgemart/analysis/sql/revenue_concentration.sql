-- Revenue by decile of creators.
WITH earned AS (
    SELECT creator_id, ifnull(sum(gross_revenue_usd), 0) AS revenue
    FROM creators LEFT JOIN ${stream_creator_revenue} USING (creator_id)
    GROUP BY ALL
), ranked AS (
    SELECT
        revenue,
        10 * (row_number() OVER (ORDER BY revenue DESC, creator_id) - 1) // count(*) OVER () + 1
            AS tenth
    FROM earned
)
SELECT
    tenth::INT AS decile,
    count(*) AS creator_count,
    sum(revenue)::DECIMAL(20, 2) AS revenue_usd,
    min(revenue)::DECIMAL(20, 2) AS min_revenue_usd,
    100 * revenue_usd / nullif(sum(revenue_usd) OVER (), 0) AS share_pct,
    100 * sum(revenue_usd) OVER (ORDER BY tenth) / nullif(sum(revenue_usd) OVER (), 0)
        AS cumulative_share_pct
FROM ranked
GROUP BY tenth
