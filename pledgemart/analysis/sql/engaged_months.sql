-- The months in which a patron has any event for a creator.
SELECT DISTINCT
    date_trunc('month', event_at)::DATE AS month_start_date, patron_id, creator_id, true AS engaged
FROM engagement_events
