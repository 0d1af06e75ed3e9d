-- The last load of each raw table.
SELECT
    table_name,
    max(_loaded_at)::TIMESTAMP AS last_loaded_at,
    (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_loaded_at)) // 1000000 AS age_seconds,
    (last_loaded_at >= '2024-12-31') IS NOT TRUE AS is_stale,
    count(id) AS row_count,
    count(id) - count(_loaded_at) AS unstamped_rows
FROM ${raw_keys} LEFT JOIN ${raw_records} USING (table_name)
GROUP BY table_name
