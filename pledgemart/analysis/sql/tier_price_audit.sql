-- Tiers on offer per rank, and how many are priced outside the rank's expected range.
SELECT
    tier_rank,
    target_low_usd,
    target_high_usd,
    count(*) AS tier_count,
    sum((price_usd < target_low_usd)::INT)::BIGINT AS priced_below,
    sum((price_usd > target_high_usd)::INT)::BIGINT AS priced_above,
    round(avg(price_usd)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_price_usd
FROM tiers
LEFT JOIN (VALUES (1, 2, 5), (2, 7, 15), (3, 20, 50), (4, 75, 150))
    AS targets (tier_rank, target_low_usd, target_high_usd) USING (tier_rank)
WHERE is_active IS NOT FALSE AND (archived_at IS NULL OR archived_at > '2025-01-01')
GROUP BY ALL
