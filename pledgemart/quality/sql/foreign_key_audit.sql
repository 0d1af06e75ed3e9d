-- Checked and orphaned rows of the twelve foreign keys.
WITH keys (child_table, child_column, parent_table, child_values) AS (
    SELECT 'tiers', 'creator_id', 'creators', list(creator_id) FROM tiers
    UNION ALL SELECT 'pledges', 'patron_id', 'patrons', list(patron_id) FROM pledges
    UNION ALL SELECT 'pledges', 'creator_id', 'creators', list(creator_id) FROM pledges
    UNION ALL SELECT 'pledges', 'tier_id', 'tiers', list(tier_id) FROM pledges
    UNION ALL SELECT 'payment_transactions', 'pledge_id', 'pledges', list(pledge_id)
    FROM payment_transactions
    UNION ALL SELECT 'payment_transactions', 'patron_id', 'patrons', list(patron_id)
    FROM payment_transactions
    UNION ALL SELECT 'payment_transactions', 'creator_id', 'creators', list(creator_id)
    FROM payment_transactions
    UNION ALL SELECT 'posts', 'creator_id', 'creators', list(creator_id) FROM posts
    UNION ALL SELECT 'posts', 'minimum_tier_id', 'tiers', list(minimum_tier_id) FROM posts
    UNION ALL SELECT 'engagement_events', 'patron_id', 'patrons', list(patron_id)
    FROM engagement_events
    UNION ALL SELECT 'engagement_events', 'creator_id', 'creators', list(creator_id)
    FROM engagement_events
    UNION ALL SELECT 'engagement_events', 'post_id', 'posts', list(post_id) FROM engagement_events
), checked AS (
    SELECT
        *,
        NOT EXISTS (FROM ${raw_records} WHERE table_name = parent_table AND id = child) AS orphan
    FROM (SELECT * EXCLUDE (child_values), unnest(ifnull(child_values, [NULL])) AS child FROM keys)
)
SELECT
    child_table,
    child_column,
    parent_table,
    count(child) AS checked_rows,
    count(child) FILTER (orphan) AS orphan_rows,
    count(DISTINCT child) FILTER (orphan) AS orphan_values
FROM checked
GROUP BY ALL
