-- Posts with month, day and access class.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (
        published_at::TIMESTAMP AS published_at,
        is_pinned IS TRUE AS is_pinned
    ),
    date_trunc('month', published_at)::TIMESTAMP AS published_month,
    published_at::DATE::TIMESTAMP AS published_date,
    ifnull(
        (MAP {'public': 'free', 'patrons_only': 'paywalled', 'tier_specific': 'premium'})[
            access_level
        ],
        'unknown'
    ) AS content_access_type,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM posts
