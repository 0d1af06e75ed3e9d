-- Lines per file and outcome.
SELECT file_name, outcome, count(*) AS line_count FROM ${csv_fields} GROUP BY ALL
