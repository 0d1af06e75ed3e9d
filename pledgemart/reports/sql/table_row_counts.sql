-- Rows per raw table.
SELECT table_name, row_count FROM ${source_freshness}
