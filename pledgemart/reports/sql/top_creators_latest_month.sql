-- The ten creators with the highest MRR in the mart's last month.
SELECT
    creator_id, creator_name, creator_category, plan_type,
    gross_mrr_usd, active_patrons, patron_engagement_rate_pct
FROM ${creator_monthly_performance}
QUALIFY rank() OVER (ORDER BY month_start_date DESC) = 1
ORDER BY gross_mrr_usd DESC, creator_id
LIMIT 10
