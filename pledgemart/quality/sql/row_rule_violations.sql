-- Each record and rule that it breaks.
SELECT 'creators' AS table_name, creator_id AS record_id, 'future_date' AS rule
FROM creators WHERE greatest(created_at, first_pledge_received_at, last_post_at) > '2025-01-01'
UNION SELECT 'patrons', patron_id, 'future_date'
FROM patrons WHERE greatest(created_at, first_pledge_at) > '2025-01-01'
UNION SELECT 'tiers', tier_id, 'future_date'
FROM tiers WHERE greatest(created_at, archived_at) > '2025-01-01'
UNION SELECT 'pledges', pledge_id, 'future_date'
FROM pledges WHERE greatest(started_at, ended_at, pause_started_at) > '2025-01-01'
UNION SELECT 'payment_transactions', transaction_id, 'future_date'
FROM payment_transactions WHERE transaction_at > '2025-01-01'
UNION SELECT 'posts', post_id, 'future_date' FROM posts WHERE published_at > '2025-01-01'
UNION SELECT 'engagement_events', event_id, 'future_date'
FROM engagement_events WHERE event_at > '2025-01-01'
UNION SELECT 'tiers', tier_id, 'non_positive_amount' FROM tiers WHERE price_usd <= 0
UNION SELECT 'pledges', pledge_id, 'non_positive_amount' FROM pledges WHERE pledge_amount_usd <= 0
UNION SELECT 'payment_transactions', transaction_id, 'non_positive_amount'
FROM payment_transactions WHERE gross_amount_usd <= 0
UNION SELECT 'creators', creator_id, 'time_order'
FROM creators WHERE first_pledge_received_at < created_at
UNION SELECT 'patrons', patron_id, 'time_order' FROM patrons WHERE first_pledge_at < created_at
UNION SELECT 'tiers', tier_id, 'time_order' FROM tiers WHERE archived_at < created_at
UNION SELECT 'pledges', pledge_id, 'time_order'
FROM pledges WHERE ended_at < started_at OR pause_started_at < started_at
UNION SELECT 'posts', post_id, 'post_before_creator'
FROM posts JOIN creators USING (creator_id) WHERE NOT published_at > created_at
UNION SELECT 'creators', creator_id, 'too_many_tiers'
FROM creators JOIN tiers USING (creator_id) GROUP BY creator_id HAVING count(*) > 8
