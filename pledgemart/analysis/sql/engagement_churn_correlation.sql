-- Correlation of a creator's engagement with churn in the same month and the next.
WITH rates AS (
    SELECT
        creator_id,
        month_start_date,
        count(engaged) / count(*) AS engagement,
        count(*) FILTER (NOT at_close) / count(*) AS churn
    FROM ${pledge_months}
    LEFT JOIN ${engaged_months} USING (month_start_date, patron_id, creator_id)
    WHERE reported AND at_opening
    GROUP BY ALL
), pairs AS (
    SELECT
        date_diff('month', now.month_start_date, later.month_start_date) AS lag_months,
        now.engagement AS x,
        later.churn AS y
    FROM rates AS now JOIN rates AS later USING (creator_id)
)
SELECT
    lag_months,
    count(x) AS pair_count,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (VALUES (0), (1)) AS lags (lag_months) LEFT JOIN pairs USING (lag_months)
GROUP BY lag_months
