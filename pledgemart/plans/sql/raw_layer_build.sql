-- Rows and keys per raw table and partition.
SELECT
    table_name,
    date_trunc('month', dated)::DATE AS partition_month,
    count(id) AS row_count,
    count(DISTINCT id) AS key_count
FROM ${raw_keys} LEFT JOIN ${raw_records} USING (table_name)
WHERE id IS NOT NULL OR table_name IN ('creators', 'patrons', 'tiers', 'posts')
GROUP BY ALL
