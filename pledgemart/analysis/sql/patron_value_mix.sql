-- Patrons per value tier, with what they have spent and what they pledge now.
WITH patrons_now AS (
    SELECT
        *,
        (
            SELECT sum(pledge_amount_usd) FROM pledges
            WHERE patron_id = patron.patron_id
                AND pledge_status = 'active' AND pause_started_at IS NULL
        ) AS mrr
    FROM ${stg_patrons} AS patron
)
SELECT
    patron_value_tier,
    count(*) AS patron_count,
    count(mrr) AS paying_patrons,
    sum(lifetime_spend_usd)::DECIMAL(20, 2) AS lifetime_spend_usd,
    ifnull(sum(mrr), 0)::DECIMAL(20, 2) AS mrr_usd,
    100 * mrr_usd / nullif((SELECT sum(mrr) FROM patrons_now), 0) AS mrr_share_pct
FROM patrons_now
GROUP BY patron_value_tier
