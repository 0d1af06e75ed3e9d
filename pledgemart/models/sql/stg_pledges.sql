-- Pledges with start month, duration and the active flag.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (
        is_first_pledge IS TRUE AS is_first_pledge,
        started_at::TIMESTAMP AS started_at,
        ended_at::TIMESTAMP AS ended_at,
        pause_started_at::TIMESTAMP AS pause_started_at
    ),
    date_trunc('month', started_at)::TIMESTAMP AS pledge_month,
    if(
        pledge_status <> 'active',
        (epoch_us(ifnull(ended_at, '2025-01-01')) - epoch_us(started_at)) // 86400000000,
        NULL
    ) AS pledge_duration_days,
    pledge_status = 'active' AND pause_started_at IS NULL AS is_currently_active,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM pledges
