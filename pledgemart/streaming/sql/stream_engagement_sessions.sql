-- Visits: a pair's events, cut wherever more than 30 minutes pass.
WITH gaps AS (
    SELECT *, event_at > lag(event_at) OVER in_order + INTERVAL 30 MINUTES AS after_gap
    FROM ${stg_engagement_events}
    WINDOW in_order AS (PARTITION BY patron_id, creator_id ORDER BY event_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER in_order AS visit
    FROM gaps
    WINDOW in_order AS (PARTITION BY patron_id, creator_id ORDER BY event_at)
)
SELECT
    patron_id,
    creator_id,
    min(event_at) AS session_start,
    max(event_at) AS session_end,
    count(*) AS event_count,
    sum(engagement_weight)::BIGINT AS engagement_score
FROM numbered
GROUP BY patron_id, creator_id, visit
