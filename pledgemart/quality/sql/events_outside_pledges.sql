-- Event rows that no pledge of their patron and creator covers.
SELECT
    event_id,
    patron_id,
    creator_id,
    event_at::TIMESTAMP AS event_at,
    if(
        EXISTS (FROM pledges AS p WHERE p.patron_id = e.patron_id AND p.creator_id = e.creator_id),
        'outside_period',
        'never_pledged'
    ) AS reason
FROM engagement_events AS e
WHERE NOT EXISTS (
    FROM pledges AS p
    WHERE p.patron_id = e.patron_id AND p.creator_id = e.creator_id
        AND started_at <= event_at AND (ended_at IS NULL OR ended_at >= event_at)
)
