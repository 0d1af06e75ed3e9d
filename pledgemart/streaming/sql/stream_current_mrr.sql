-- Each creator's totals over the pledges' current rows.
SELECT
    creator_id,
    count(*) AS pledge_count,
    count(*) FILTER (running) AS active_pledges,
    count(DISTINCT patron_id) FILTER (running) AS active_patrons,
    sum(if(running, pledge_amount_usd, 0))::DECIMAL(20, 2) AS current_mrr_usd
FROM (
    SELECT *, pledge_status = 'active' AND pause_started_at IS NULL AS running FROM ${pledge_upsert}
)
GROUP BY ALL
