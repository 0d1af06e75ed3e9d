-- Churn by the number of posts in the month before.
SELECT
    CASE
        WHEN posts_last_month IS NULL THEN 'silent'
        WHEN posts_last_month < 4 THEN 'occasional'
        ELSE 'frequent'
    END AS cadence,
    count(DISTINCT (creator_id, month_start_date)) AS creator_months,
    count(*) AS opening_pledges,
    count(*) FILTER (NOT at_close) AS ended_pledges,
    100 * ended_pledges / opening_pledges AS churn_pct
FROM ${pledge_months} LEFT JOIN ${monthly_posts} USING (creator_id, month_start_date)
WHERE reported AND at_opening
GROUP BY cadence
