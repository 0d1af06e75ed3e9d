-- Content and engagement per category.
SELECT
    creator_category,
    sum(posts_published)::BIGINT AS total_posts,
    sum(COLUMNS('^total_(views|likes|comments)$'))::BIGINT,
    round(avg(patron_engagement_rate_pct)::DECIMAL(28, 10), 2)::DECIMAL(20, 2)
        AS avg_engagement_rate
FROM ${creator_monthly_performance}
GROUP BY ALL
