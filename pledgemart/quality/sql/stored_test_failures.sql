-- The values that break a staging test, and the number of rows that hold each.
WITH offending (model, column_name, test, failing_value) AS (
    SELECT table_name, key_column, 'unique', id
    FROM ${raw_keys} JOIN ${raw_records} USING (table_name)
    QUALIFY count(*) OVER (PARTITION BY table_name, id) > 1
    UNION ALL SELECT 'tiers', 'creator_id', 'relationships', creator_id
    FROM tiers ANTI JOIN creators USING (creator_id)
    UNION ALL SELECT 'pledges', 'creator_id', 'relationships', creator_id
    FROM pledges ANTI JOIN creators USING (creator_id)
    UNION ALL SELECT 'posts', 'creator_id', 'relationships', creator_id
    FROM posts ANTI JOIN creators USING (creator_id)
    UNION ALL SELECT 'pledges', 'patron_id', 'relationships', patron_id
    FROM pledges ANTI JOIN patrons USING (patron_id)
    UNION ALL SELECT 'creators', 'plan_type', 'accepted_values', plan_type
    FROM creators WHERE plan_type NOT IN ('lite', 'pro', 'premium')
    UNION ALL SELECT 'creators', 'status', 'accepted_values', status
    FROM creators WHERE status NOT IN ('active', 'paused', 'suspended', 'deleted')
    UNION ALL SELECT 'pledges', 'pledge_status', 'accepted_values', pledge_status
    FROM pledges WHERE pledge_status NOT IN ('active', 'paused', 'churned', 'declined')
    UNION ALL
    SELECT 'payment_transactions', 'transaction_status', 'accepted_values', transaction_status
    FROM payment_transactions
    WHERE transaction_status NOT IN ('pending', 'succeeded', 'failed', 'refunded')
    UNION ALL SELECT 'payment_transactions', 'transaction_type', 'accepted_values', transaction_type
    FROM payment_transactions
    WHERE transaction_type NOT IN ('pledge_payment', 'refund', 'chargeback')
    UNION ALL SELECT 'engagement_events', 'event_type', 'accepted_values', event_type
    FROM engagement_events WHERE event_type NOT IN ('view', 'like', 'unlike', 'comment', 'share')
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
