-- Engagement per post, by post type.
WITH per_post AS (
    SELECT
        post_type,
        count(event_id) AS events,
        ifnull(sum(engagement_weight), 0) AS score,
        count(DISTINCT patron_id) AS patrons
    FROM (SELECT DISTINCT post_id, post_type FROM posts)
    LEFT JOIN ${stg_engagement_events} USING (post_id)
    GROUP BY post_id, post_type
)
SELECT
    post_type,
    count(*) AS post_count,
    sum(events)::BIGINT AS event_count,
    sum(score)::BIGINT AS engagement_score,
    avg(events) AS events_per_post,
    avg(patrons) AS patrons_per_post
FROM per_post
GROUP BY ALL
