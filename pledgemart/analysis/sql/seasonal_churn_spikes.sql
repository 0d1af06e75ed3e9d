-- Monthly churn against the six months before and the same month a year earlier.
WITH counts AS (
    SELECT
        range::DATE AS month,
        count(*) FILTER (at_opening) AS opening,
        count(*) FILTER (at_opening AND NOT at_close) AS ended
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)
    LEFT JOIN ${pledge_months} ON month_start_date = range
    GROUP BY ALL
)
SELECT
    now.month AS month_start_date,
    now.opening AS opening_pledges,
    now.ended AS ended_pledges,
    100 * now.ended / nullif(now.opening, 0) AS churn_pct,
    100 * sum(past.ended) / nullif(sum(past.opening), 0) AS baseline_pct,
    max(100 * year_ago.ended / nullif(year_ago.opening, 0)) AS last_year_pct,
    now.ended > 0 AND sum(past.ended) > 0
        AND 20 * now.ended * sum(past.opening) >= 23 * sum(past.ended) * now.opening AS is_spike
FROM counts AS now
JOIN counts AS past ON date_diff('month', past.month, now.month) BETWEEN 1 AND 6
JOIN counts AS year_ago ON date_diff('month', year_ago.month, now.month) = 12
GROUP BY now.month, now.opening, now.ended
