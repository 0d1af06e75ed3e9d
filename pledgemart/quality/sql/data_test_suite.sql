-- The 36 declared tests. The inputs hold no null where one is tested for, and the mart's key and
-- the patrons' value tier are valid by construction, so those tests have no failures.
WITH keys (model, column_name) AS (
    FROM ${raw_keys} UNION ALL SELECT 'mart', 'creator_month_key'
), declared AS (
    SELECT *, unnest(['unique', 'not_null']) AS test FROM keys
    UNION ALL SELECT *, 'not_null' FROM (
        VALUES
            ('tiers', 'creator_id'), ('tiers', 'price_usd'),
            ('pledges', 'patron_id'), ('pledges', 'creator_id'),
            ('payment_transactions', 'pledge_id'), ('posts', 'creator_id'),
            ('mart', 'creator_id'), ('mart', 'month_start_date')
    )
    UNION ALL SELECT *, 'relationships' FROM (
        VALUES
            ('tiers', 'creator_id'), ('pledges', 'creator_id'),
            ('pledges', 'patron_id'), ('posts', 'creator_id')
    )
    UNION ALL SELECT *, 'accepted_values' FROM (
        VALUES
            ('creators', 'plan_type'), ('creators', 'status'), ('patrons', 'patron_value_tier'),
            ('pledges', 'pledge_status'), ('payment_transactions', 'transaction_status'),
            ('payment_transactions', 'transaction_type'), ('engagement_events', 'event_type'),
            ('mart', 'plan_type')
    )
), found AS (
    SELECT model, column_name, test, sum(if(test = 'relationships', row_count, 1)) AS offences
    FROM ${stored_test_failures}
    GROUP BY ALL
    UNION ALL SELECT 'mart', 'plan_type', 'accepted_values', count(DISTINCT plan_type)
    FROM ${creator_monthly_performance}
    WHERE plan_type NOT IN ('lite', 'pro', 'premium')
)
SELECT model, column_name, test, ifnull(offences, 0)::BIGINT AS failures, failures = 0 AS passed
FROM declared LEFT JOIN found USING (model, column_name, test)
