-- The mart over the accepted CSV lines, which stand in for the raw tables of the same names.
WITH accepted AS MATERIALIZED (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name, f[1]) AS is_first
    FROM ${csv_fields}
    WHERE outcome = 'loaded'
), creators AS (
    SELECT
        f[1] AS creator_id, f[2] AS creator_name, f[4] AS category, f[6] AS country_code,
        f[8] AS plan_type, try_cast(f[12] AS TIMESTAMP) AS first_pledge_received_at
    FROM accepted WHERE file_name = 'creators.csv' AND is_first
), tiers AS (
    SELECT f[1] AS tier_id, try_cast(f[4] AS INT) AS tier_rank
    FROM accepted WHERE file_name = 'tiers.csv' AND is_first
), pledges AS (
    SELECT
        f[1] AS pledge_id, f[2] AS patron_id, f[3] AS creator_id, f[4] AS tier_id,
        try_cast(f[5] AS DECIMAL(10, 2)) AS pledge_amount_usd, f[6] AS pledge_status,
        try_cast(f[7] AS BOOLEAN) AS is_first_pledge
    FROM accepted WHERE file_name = 'pledges.csv' AND is_first
), posts AS (
    SELECT
        f[1] AS post_id, f[2] AS creator_id, f[5] AS access_level,
        try_cast(f[7] AS TIMESTAMP) AS published_at
    FROM accepted WHERE file_name = 'posts.csv'
), engagement_events AS (
    SELECT
        f[2] AS patron_id, f[3] AS creator_id, f[5] AS event_type,
        try_cast(f[6] AS TIMESTAMP) AS event_at, NULL AS _loaded_at
    FROM accepted WHERE file_name = 'engagement_events.csv'
), payment_transactions AS (
    SELECT
        f[1] AS transaction_id,
        f[2] AS pledge_id,
        f[3] AS patron_id,
        f[4] AS creator_id,
        f[5] AS transaction_type,
        f[6] AS transaction_status,
        try_cast(f[7] AS DECIMAL(10, 2)) AS gross_amount_usd,
        try_cast(f[8] AS DECIMAL(10, 2)) AS platform_fee_usd,
        try_cast(f[9] AS DECIMAL(10, 2)) AS processing_fee_usd,
        try_cast(f[10] AS DECIMAL(10, 2)) AS net_amount_usd,
        f[11] AS payment_method,
        f[12] AS failure_reason,
        try_cast(f[13] AS TIMESTAMP) AS transaction_at
    FROM accepted WHERE file_name = 'payment_transactions.csv'
)
SELECT
    creator_id, month_start_date, creator_name, plan_type, active_patrons,
    gross_mrr_usd, gross_revenue_usd, posts_published, engaged_patrons
FROM ${creator_monthly_performance}
