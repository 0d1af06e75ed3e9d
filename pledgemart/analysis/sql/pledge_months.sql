-- Each pledge with each month of 2022 to 2024 at whose opening or close it is live.
SELECT
    month::DATE AS month_start_date,
    pledges.*,
    started_at < month AND ifnull(ended_at >= month, true) AS at_opening,
    started_at < month + INTERVAL 1 MONTH AND ifnull(ended_at >= month + INTERVAL 1 MONTH, true)
        AS at_close,
    if(at_opening, pledge_amount_usd, 0) AS opening_amount,
    if(at_close, pledge_amount_usd, 0) AS closing_amount,
    month >= '2023-01-01' AS reported
FROM pledges, range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months (month)
WHERE at_opening OR at_close
