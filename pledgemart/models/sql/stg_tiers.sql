-- Tiers with a price bucket.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (
        is_active IS NOT FALSE AS is_active,
        created_at::TIMESTAMP AS created_at,
        archived_at::TIMESTAMP AS archived_at
    ),
    CASE
        WHEN price_usd <= 5 THEN 'micro'
        WHEN price_usd <= 15 THEN 'standard'
        WHEN price_usd <= 30 THEN 'premium'
        ELSE 'whale'
    END AS price_bucket,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM tiers
