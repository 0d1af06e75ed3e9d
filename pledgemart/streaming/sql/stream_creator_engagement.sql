-- Engagement per creator and day over the distinct events.
SELECT
    creator_id,
    event_at::DATE AS event_date,
    count(*) FILTER (event_type = 'view') AS total_views,
    count(*) FILTER (event_type = 'like') AS total_likes,
    count(*) FILTER (event_type = 'comment') AS total_comments,
    count(*) FILTER (event_type = 'share') AS total_shares,
    count(DISTINCT patron_id) AS engaged_patrons,
    sum(engagement_weight)::BIGINT AS total_engagement_score
FROM (SELECT DISTINCT * FROM ${stg_engagement_events})
GROUP BY ALL
