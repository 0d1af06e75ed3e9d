-- Nulls per required column.
WITH counted AS (
    SELECT
        'creators' AS table_name,
        count(*) - count(COLUMNS(['creator_id', 'creator_name', 'created_at']))
    FROM creators
    UNION ALL BY NAME SELECT
        'patrons' AS table_name, count(*) - count(COLUMNS(['patron_id', 'created_at']))
    FROM patrons
    UNION ALL BY NAME SELECT
        'tiers' AS table_name, count(*) - count(COLUMNS('^tier_|^creator_id|^price|^created'))
    FROM tiers
    UNION ALL BY NAME SELECT
        'pledges' AS table_name, count(*) - count(COLUMNS('^pledge_|^patron_|^creator_|^started'))
    FROM pledges
    UNION ALL BY NAME SELECT
        'payment_transactions' AS table_name, count(*) - count(COLUMNS('^transaction_|_id$|^gross'))
    FROM payment_transactions
    UNION ALL BY NAME SELECT
        'posts' AS table_name, count(*) - count(COLUMNS(['post_id', 'creator_id']))
    FROM posts
    UNION ALL BY NAME SELECT
        'engagement_events' AS table_name, count(*) - count(COLUMNS('^event_|^patron_|^creator_'))
    FROM engagement_events
)
SELECT * FROM counted UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
