-- The data lines of the seven CSV files, with their fields and outcome.
WITH declared (file_name, place, column_name, column_type, required) AS (
    VALUES
        ('creators.csv', 1, 'creator_id', 'string', true),
        ('creators.csv', 2, 'creator_name', 'string', true),
        ('creators.csv', 3, 'email', 'string', false),
        ('creators.csv', 4, 'category', 'string', false),
        ('creators.csv', 5, 'subcategory', 'string', false),
        ('creators.csv', 6, 'country_code', 'string', false),
        ('creators.csv', 7, 'currency_code', 'string', false),
        ('creators.csv', 8, 'plan_type', 'string', false),
        ('creators.csv', 9, 'is_nsfw', 'boolean', false),
        ('creators.csv', 10, 'is_verified', 'boolean', false),
        ('creators.csv', 11, 'created_at', 'timestamp', true),
        ('creators.csv', 12, 'first_pledge_received_at', 'timestamp', false),
        ('creators.csv', 13, 'last_post_at', 'timestamp', false),
        ('creators.csv', 14, 'status', 'string', false),
        ('patrons.csv', 1, 'patron_id', 'string', true),
        ('patrons.csv', 2, 'patron_name', 'string', false),
        ('patrons.csv', 3, 'email', 'string', false),
        ('patrons.csv', 4, 'country_code', 'string', false),
        ('patrons.csv', 5, 'created_at', 'timestamp', true),
        ('patrons.csv', 6, 'first_pledge_at', 'timestamp', false),
        ('patrons.csv', 7, 'lifetime_spend_usd', 'decimal(12,2)', false),
        ('patrons.csv', 8, 'status', 'string', false),
        ('tiers.csv', 1, 'tier_id', 'string', true),
        ('tiers.csv', 2, 'creator_id', 'string', true),
        ('tiers.csv', 3, 'tier_name', 'string', true),
        ('tiers.csv', 4, 'tier_rank', 'int', true),
        ('tiers.csv', 5, 'price_usd', 'decimal(10,2)', true),
        ('tiers.csv', 6, 'description', 'string', false),
        ('tiers.csv', 7, 'is_active', 'boolean', false),
        ('tiers.csv', 8, 'created_at', 'timestamp', true),
        ('tiers.csv', 9, 'archived_at', 'timestamp', false),
        ('pledges.csv', 1, 'pledge_id', 'string', true),
        ('pledges.csv', 2, 'patron_id', 'string', true),
        ('pledges.csv', 3, 'creator_id', 'string', true),
        ('pledges.csv', 4, 'tier_id', 'string', false),
        ('pledges.csv', 5, 'pledge_amount_usd', 'decimal(10,2)', true),
        ('pledges.csv', 6, 'pledge_status', 'string', true),
        ('pledges.csv', 7, 'is_first_pledge', 'boolean', false),
        ('pledges.csv', 8, 'started_at', 'timestamp', true),
        ('pledges.csv', 9, 'ended_at', 'timestamp', false),
        ('pledges.csv', 10, 'pause_started_at', 'timestamp', false),
        ('pledges.csv', 11, 'churn_reason', 'string', false),
        ('payment_transactions.csv', 1, 'transaction_id', 'string', true),
        ('payment_transactions.csv', 2, 'pledge_id', 'string', true),
        ('payment_transactions.csv', 3, 'patron_id', 'string', true),
        ('payment_transactions.csv', 4, 'creator_id', 'string', true),
        ('payment_transactions.csv', 5, 'transaction_type', 'string', true),
        ('payment_transactions.csv', 6, 'transaction_status', 'string', true),
        ('payment_transactions.csv', 7, 'gross_amount_usd', 'decimal(10,2)', true),
        ('payment_transactions.csv', 8, 'platform_fee_usd', 'decimal(10,2)', false),
        ('payment_transactions.csv', 9, 'processing_fee_usd', 'decimal(10,2)', false),
        ('payment_transactions.csv', 10, 'net_amount_usd', 'decimal(10,2)', false),
        ('payment_transactions.csv', 11, 'payment_method', 'string', false),
        ('payment_transactions.csv', 12, 'failure_reason', 'string', false),
        ('payment_transactions.csv', 13, 'transaction_at', 'timestamp', true),
        ('posts.csv', 1, 'post_id', 'string', true),
        ('posts.csv', 2, 'creator_id', 'string', true),
        ('posts.csv', 3, 'title', 'string', false),
        ('posts.csv', 4, 'post_type', 'string', false),
        ('posts.csv', 5, 'access_level', 'string', false),
        ('posts.csv', 6, 'minimum_tier_id', 'string', false),
        ('posts.csv', 7, 'published_at', 'timestamp', false),
        ('posts.csv', 8, 'is_pinned', 'boolean', false),
        ('engagement_events.csv', 1, 'event_id', 'string', true),
        ('engagement_events.csv', 2, 'patron_id', 'string', true),
        ('engagement_events.csv', 3, 'creator_id', 'string', true),
        ('engagement_events.csv', 4, 'post_id', 'string', false),
        ('engagement_events.csv', 5, 'event_type', 'string', true),
        ('engagement_events.csv', 6, 'event_at', 'timestamp', true)
), layouts AS (
    SELECT file_name, string_agg(column_name, ',' ORDER BY place) AS header, count(*) AS width
    FROM declared
    GROUP BY file_name
), split AS (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces,
        [
            nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN pieces
        ] AS fields
    FROM csv_lines JOIN layouts USING (file_name)
    WHERE line_text NOT IN ('', header)
), checked AS (
    SELECT
        line_id,
        bool_or(value IS NULL AND required) AS has_gap,
        bool_or(value IS NOT NULL AND NOT CASE column_type
            WHEN 'timestamp' THEN ifnull(strftime(try_cast(value AS TIMESTAMP), '%c') = value, false)
            WHEN 'boolean' THEN lower(value) IN ('true', 'false')
            WHEN 'int'
                THEN regexp_full_match(value, '-?\d+(\.0+)?') AND try_cast(value AS INT) IS NOT NULL
            WHEN 'decimal(10,2)' THEN regexp_full_match(value, '-?0*\d{1,8}(\.\d\d?0*)?')
            WHEN 'decimal(12,2)' THEN regexp_full_match(value, '-?0*\d{1,10}(\.\d\d?0*)?')
            ELSE true
        END) AS has_misfit
    FROM (SELECT *, fields[place] AS value FROM split JOIN declared USING (file_name))
    GROUP BY line_id
)
SELECT
    line_id,
    file_name,
    CASE
        WHEN array_to_string(pieces, ',') <> line_text OR len(pieces) <> width
            THEN 'malformed'
        WHEN has_misfit THEN 'bad_type'
        WHEN has_gap THEN 'missing_required'
        ELSE 'loaded'
    END AS outcome,
    if(outcome = 'loaded', fields, NULL) AS f
FROM split JOIN checked USING (line_id)
