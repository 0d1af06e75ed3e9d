-- Events with month, day and weight.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (event_at::TIMESTAMP AS event_at),
    date_trunc('month', event_at)::TIMESTAMP AS event_month,
    event_at::DATE::TIMESTAMP AS event_date,
    ifnull((MAP {'like': 3, 'comment': 5, 'share': 7})[event_type], 1) AS engagement_weight,
    TIMESTAMP '2025-01-01' AS _stg_loaded_at
FROM engagement_events
