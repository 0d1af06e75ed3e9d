-- The ten largest MRR changes of each month.
SELECT
    month_start_date,
    row_number() OVER (PARTITION BY month_start_date ORDER BY abs(change) DESC, creator_id)::INT
        AS driver_rank,
    creator_id,
    change::DECIMAL(20, 2) AS mrr_change_usd,
    sum(change) OVER (PARTITION BY month_start_date)::DECIMAL(20, 2) AS platform_change_usd,
    100 * change / nullif(platform_change_usd, 0) AS share_of_change_pct
FROM (SELECT *, closing_mrr_usd - opening_mrr_usd AS change FROM ${mrr_bridge})
WHERE change <> 0
QUALIFY driver_rank <= 10
