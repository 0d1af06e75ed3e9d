-- The seven raw tables and their key columns.
SELECT * FROM (
    VALUES
        ('creators', 'creator_id'), ('patrons', 'patron_id'), ('tiers', 'tier_id'),
        ('pledges', 'pledge_id'), ('payment_transactions', 'transaction_id'),
        ('posts', 'post_id'), ('engagement_events', 'event_id')
) AS raw_keys (table_name, key_column)
