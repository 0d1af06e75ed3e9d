-- The key and load time of every raw row, and the time that partitions its table, if any.
SELECT 'creators' AS table_name, creator_id AS id, _loaded_at, NULL::TIMESTAMPTZ AS dated
FROM creators
UNION ALL SELECT 'patrons', patron_id, _loaded_at, NULL FROM patrons
UNION ALL SELECT 'tiers', tier_id, _loaded_at, NULL FROM tiers
UNION ALL SELECT 'pledges', pledge_id, _loaded_at, started_at FROM pledges
UNION ALL SELECT 'payment_transactions', transaction_id, _loaded_at, transaction_at
FROM payment_transactions
UNION ALL SELECT 'posts', post_id, _loaded_at, NULL FROM posts
UNION ALL SELECT 'engagement_events', event_id, _loaded_at, event_at FROM engagement_events
