-- Creators with high engagement and high MRR in the mart's last month.
SELECT
    creator_id, creator_name, creator_category,
    gross_mrr_usd, patron_engagement_rate_pct, posts_published
FROM ${creator_monthly_performance}
QUALIFY rank() OVER (ORDER BY month_start_date DESC) = 1
    AND patron_engagement_rate_pct > 50
    AND gross_mrr_usd > 1000
