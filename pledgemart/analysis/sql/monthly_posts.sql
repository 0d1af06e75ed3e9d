-- The distinct posts of each creator and month, filed under the month after.
SELECT
    creator_id,
    (date_trunc('month', published_at) + INTERVAL 1 MONTH)::DATE AS month_start_date,
    count(DISTINCT post_id) AS posts_last_month
FROM posts
GROUP BY ALL
