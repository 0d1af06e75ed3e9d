-- Pledges per status.
SELECT
    pledge_status,
    count(*) AS pledge_count,
    round(avg(pledge_amount_usd)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_pledge_amount
FROM pledges
GROUP BY ALL
