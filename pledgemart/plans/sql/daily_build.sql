-- The rows that each model of a full build publishes.
SELECT
    'stg_' || replace(table_name, 'payment_', '') AS model, 'view' AS materialization, row_count
FROM ${table_row_counts}
UNION ALL SELECT 'time_spine', 'table', DATE '2031-01-01' - DATE '2020-01-01'
UNION ALL SELECT 'creator_monthly_performance', 'table', count(*)
FROM ${creator_monthly_performance}
