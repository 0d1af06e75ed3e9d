-- Creators with defaults and ages. The as-of time opens a month, so a month is whole only for an
-- account that was opened at such an instant too, or after the as-of time.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (
        ifnull(currency_code, 'USD') AS currency_code,
        ifnull(plan_type, 'pro') AS plan_type,
        is_nsfw IS TRUE AS is_nsfw,
        is_verified IS TRUE AS is_verified,
        created_at::TIMESTAMP AS created_at,
        first_pledge_received_at::TIMESTAMP AS first_pledge_received_at,
        last_post_at::TIMESTAMP AS last_post_at,
        ifnull(status, 'active') AS status
    ),
    (epoch_us(ifnull(first_pledge_received_at, '2025-01-01')) - epoch_us(created_at))
        // 86400000000 AS days_to_first_pledge,
    (2025 - year(created_at)) * 12 + 1 - month(created_at)
        - (created_at < '2025-01-01' AND created_at > date_trunc('month', created_at))::INT
        AS account_age_months,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM creators
