-- Patrons with defaults, account age and value tier.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (
        created_at::TIMESTAMP AS created_at,
        first_pledge_at::TIMESTAMP AS first_pledge_at,
        ifnull(lifetime_spend_usd, 0) AS lifetime_spend_usd,
        ifnull(status, 'active') AS status
    ),
    (2025 - year(created_at)) * 12 + 1 - month(created_at)
        - (created_at < '2025-01-01' AND created_at > date_trunc('month', created_at))::INT
        AS account_age_months,
    CASE
        WHEN lifetime_spend_usd >= 1000 THEN 'whale'
        WHEN lifetime_spend_usd >= 500 THEN 'high_value'
        WHEN lifetime_spend_usd >= 100 THEN 'regular'
        ELSE 'casual'
    END AS patron_value_tier,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM patrons
