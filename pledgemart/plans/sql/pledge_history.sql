-- One version per change of tier, amount or status.
WITH states AS (
    FROM (FROM pledges UNION ALL BY NAME FROM pledge_updates)
    QUALIFY row_number() OVER (PARTITION BY pledge_id, changed_at ORDER BY update_id DESC) = 1
), openings AS (
    FROM states
    WINDOW in_order AS (PARTITION BY pledge_id ORDER BY changed_at NULLS FIRST)
    QUALIFY tier_id IS DISTINCT FROM lag(tier_id) OVER in_order
        OR pledge_amount_usd IS DISTINCT FROM lag(pledge_amount_usd) OVER in_order
        OR pledge_status IS DISTINCT FROM lag(pledge_status) OVER in_order
)
SELECT
    pledge_id,
    (row_number() OVER in_order)::INT AS version,
    tier_id,
    pledge_amount_usd,
    pledge_status,
    changed_at::TIMESTAMP AS valid_from,
    lead(changed_at::TIMESTAMP) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY pledge_id ORDER BY changed_at NULLS FIRST)
