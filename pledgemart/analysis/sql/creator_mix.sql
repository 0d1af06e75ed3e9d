-- Creators by category, size band and number of tiers.
WITH described AS (
    SELECT
        category,
        (
            SELECT ifnull(sum(pledge_amount_usd), 0) FROM pledges AS p
            WHERE p.creator_id = c.creator_id
                AND started_at < '2025-01-01' AND ifnull(ended_at >= '2025-01-01', true)
        ) AS mrr,
        (SELECT count(*) FROM tiers AS t WHERE t.creator_id = c.creator_id) AS tier_count
    FROM creators AS c
), placed AS (
    SELECT
        unnest(['category', 'size_band', 'tier_count']) AS dimension,
        unnest([
            category,
            if(mrr < 1000, 'emerging', if(mrr < 10000, 'established', 'top_creator')),
            tier_count::VARCHAR
        ]) AS bucket
    FROM described
)
SELECT
    dimension,
    bucket,
    count(*) AS creator_count,
    100 * count(*) / (SELECT count(*) FROM creators) AS share_pct,
    CASE dimension
        WHEN 'category' THEN (MAP {
            'podcasts': 25, 'video': 20, 'visual_art': 18, 'education': 15,
            'writing': 10, 'music': 7, 'games': 5
        })[bucket]
        WHEN 'size_band' THEN (MAP {'emerging': 60, 'established': 30, 'top_creator': 10})[bucket]
    END AS target_pct
FROM placed
GROUP BY dimension, bucket
