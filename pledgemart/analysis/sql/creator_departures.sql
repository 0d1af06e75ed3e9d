-- Creators with live pledges at a month's opening and none at its close.
WITH live AS (
    SELECT *, bool_or(at_close) OVER (PARTITION BY patron_id, month_start_date) AS patron_stays
    FROM ${pledge_months}
    WHERE reported
)
SELECT
    month_start_date,
    creator_id,
    sum(pledge_amount_usd)::DECIMAL(20, 2) AS lost_mrr_usd,
    count(DISTINCT patron_id) AS lost_patrons,
    count(DISTINCT patron_id) FILTER (NOT patron_stays) AS patrons_left_platform,
    row_number() OVER (PARTITION BY month_start_date ORDER BY lost_mrr_usd DESC, creator_id)::INT
        AS departure_rank
FROM live
GROUP BY month_start_date, creator_id
HAVING NOT bool_or(at_close)
