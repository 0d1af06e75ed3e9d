-- Active pledges by tier rank.
SELECT
    tier_rank,
    count(*) AS pledge_count,
    count(DISTINCT (patron_id, pledges.creator_id)) AS members,
    100 * members / sum(members) OVER () AS share_pct,
    sum(pledge_amount_usd)::DECIMAL(20, 2) AS mrr_usd,
    min(price_usd) AS min_price_usd,
    max(price_usd) AS max_price_usd,
    (MAP {1: 50, 2: 35, 3: 12, 4: 3})[tier_rank] AS target_pct
FROM pledges LEFT JOIN tiers USING (tier_id)
WHERE pledge_status = 'active'
GROUP BY tier_rank
