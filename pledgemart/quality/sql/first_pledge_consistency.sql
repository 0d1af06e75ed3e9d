-- Accounts whose recorded first-pledge time contradicts their pledges.
WITH accounts AS (
    SELECT
        'creator' AS entity,
        creator_id AS entity_id,
        first_pledge_received_at::TIMESTAMP AS recorded_at,
        min(started_at)::TIMESTAMP AS earliest_started_at
    FROM creators LEFT JOIN pledges USING (creator_id)
    GROUP BY ALL
    UNION ALL SELECT 'patron', patron_id, first_pledge_at::TIMESTAMP, min(started_at)::TIMESTAMP
    FROM patrons JOIN pledges USING (patron_id)
    GROUP BY ALL
)
SELECT * FROM accounts
WHERE if(
    entity = 'creator',
    recorded_at IS DISTINCT FROM earliest_started_at,
    recorded_at IS NULL OR recorded_at > earliest_started_at
)
