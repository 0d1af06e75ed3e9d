-- Members at each month's close, and those who engaged in the month, by tier group.
WITH memberships AS (
    SELECT month_start_date, patron_id, live.creator_id, max(tier_rank) AS best
    FROM ${pledge_months} AS live LEFT JOIN tiers USING (tier_id)
    WHERE reported AND at_close
    GROUP BY ALL
)
SELECT
    month_start_date,
    CASE WHEN best > 2 THEN 'tier_3_plus' WHEN best > 0 THEN 'tier_' || best ELSE 'custom' END
        AS tier_group,
    count(*) AS members,
    count(engaged) AS engaged_members,
    100 * engaged_members / members AS engagement_rate_pct
FROM memberships LEFT JOIN ${engaged_months} USING (month_start_date, patron_id, creator_id)
GROUP BY month_start_date, tier_group
