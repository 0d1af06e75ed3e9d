-- The live pledges at the midnight after each day.
WITH days AS (
    SELECT range::DATE AS date_day, range + INTERVAL 1 DAY AS midnight
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
), live AS (
    SELECT *, ifnull(pause_started_at < midnight, false) AS paused
    FROM days LEFT JOIN pledges ON started_at < midnight AND ifnull(ended_at >= midnight, true)
)
SELECT
    date_day,
    count(pledge_id) AS live_pledges,
    count(*) FILTER (paused) AS paused_pledges,
    count(DISTINCT patron_id) FILTER (NOT paused) AS paying_patrons,
    ifnull(sum(pledge_amount_usd) FILTER (NOT paused), 0)::DECIMAL(20, 2) AS mrr_usd
FROM live
GROUP BY ALL
