-- Four series by month of the year.
WITH observed (series, month_of_year, seen) AS (
    SELECT 'new_pledges', month(started_at), 1 FROM pledges
    UNION ALL SELECT 'new_patrons', month(first_pledge_at), 1 FROM patrons
    UNION ALL SELECT 'engagement', month(event_at), 1 FROM engagement_events
    UNION ALL SELECT 'card_expired', month(transaction_at), 1 FROM payment_transactions
    WHERE transaction_status = 'failed' AND failure_reason = 'card_expired'
), grid AS (
    SELECT
        unnest(['new_pledges', 'new_patrons', 'engagement', 'card_expired']) AS series,
        range::INT AS month_of_year
    FROM range(1, 13)
)
SELECT
    series,
    month_of_year,
    count(seen) AS row_count,
    12 * row_count / nullif(sum(row_count) OVER (PARTITION BY series), 0) AS season_index
FROM grid LEFT JOIN observed USING (series, month_of_year)
GROUP BY series, month_of_year
