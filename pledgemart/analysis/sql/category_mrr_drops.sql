-- Each category's monthly MRR change beside the platform's.
WITH sums AS (
    SELECT
        month_start_date, category, sum(opening_amount) AS opening, sum(closing_amount) AS closing
    FROM ${pledge_months} JOIN creators USING (creator_id)
    WHERE reported
    GROUP BY ALL
)
SELECT
    month_start_date,
    category,
    opening::DECIMAL(20, 2) AS opening_mrr_usd,
    closing::DECIMAL(20, 2) AS closing_mrr_usd,
    if(opening > 0, 100 * (closing - opening) / opening, NULL) AS change_pct,
    if(
        sum(opening) OVER same_month > 0,
        100 * sum(closing - opening) OVER same_month / sum(opening) OVER same_month,
        NULL
    ) AS platform_change_pct,
    opening > 0 AND 5 * closing <= 4 * opening AS is_drop
FROM sums
WINDOW same_month AS (PARTITION BY month_start_date)
