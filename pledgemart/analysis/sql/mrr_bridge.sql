-- Each creator's MRR movements per month, judged member by member.
WITH members AS (
    SELECT
        creator_id,
        month_start_date,
        sum(pledge_amount_usd) FILTER (at_opening) AS opening,
        sum(pledge_amount_usd) FILTER (at_close) AS closing
    FROM ${pledge_months}
    WHERE reported
    GROUP BY creator_id, month_start_date, patron_id
)
SELECT
    creator_id,
    month_start_date,
    sum(ifnull(opening, 0))::DECIMAL(20, 2) AS opening_mrr_usd,
    sum(if(opening IS NULL, closing, 0))::DECIMAL(20, 2) AS new_mrr_usd,
    sum(if(closing > opening, closing - opening, 0))::DECIMAL(20, 2) AS expansion_mrr_usd,
    sum(if(closing < opening, opening - closing, 0))::DECIMAL(20, 2) AS contraction_mrr_usd,
    sum(if(closing IS NULL, opening, 0))::DECIMAL(20, 2) AS lost_mrr_usd,
    sum(ifnull(closing, 0))::DECIMAL(20, 2) AS closing_mrr_usd
FROM members
GROUP BY ALL
