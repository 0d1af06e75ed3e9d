-- What is left of each monthly cohort of pledges at every later close.
WITH followed AS (
    SELECT
        *,
        date_trunc('month', started_at)::DATE AS cohort_month,
        unnest(range(date_diff('month', started_at::DATE, DATE '2025-01-01')))::INT AS months_since
    FROM pledges
), judged AS (
    SELECT *, ifnull(ended_at >= cohort_month + to_months(months_since + 1), true) AS retained
    FROM followed
)
SELECT
    cohort_month,
    months_since,
    count(*) AS cohort_size,
    count(*) FILTER (retained) AS retained_pledges,
    sum(if(retained, pledge_amount_usd, 0))::DECIMAL(20, 2) AS retained_mrr_usd,
    100 * retained_pledges / cohort_size AS retention_pct
FROM judged
GROUP BY cohort_month, months_since
