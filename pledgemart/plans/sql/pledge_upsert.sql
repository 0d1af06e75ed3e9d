-- Each pledge's newest row, compared with the exported one.
WITH states AS (
    SELECT
        *,
        to_json(row(
            patron_id, creator_id, tier_id, pledge_amount_usd, pledge_status, is_first_pledge,
            started_at, ended_at, pause_started_at, churn_reason
        )) AS content
    FROM (FROM pledges UNION ALL BY NAME FROM pledge_updates)
)
SELECT
    pledge_id, patron_id, creator_id, tier_id, pledge_amount_usd, pledge_status, is_first_pledge,
    COLUMNS(['started_at', 'ended_at', 'pause_started_at'])::TIMESTAMP,
    churn_reason,
    update_id AS last_update_id,
    CASE content = max(content) FILTER (update_id IS NULL) OVER (PARTITION BY pledge_id)
        WHEN true THEN 'unchanged'
        WHEN false THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM states
QUALIFY 1 = row_number() OVER (
    PARTITION BY pledge_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
