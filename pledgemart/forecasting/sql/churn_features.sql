-- Each pledge at the opening of each month in which it is live, with the month before it.
WITH snapshots AS (
    SELECT *, month_start_date::TIMESTAMP AS moment, moment - INTERVAL 1 MONTH AS last_month
    FROM ${pledge_months} LEFT JOIN ${monthly_posts} USING (creator_id, month_start_date)
    WHERE at_opening AND month_start_date >= '2023-02-01'
), events AS ${stg_engagement_events}
SELECT
    pledge_id,
    month_start_date AS snapshot_date,
    (epoch_us(moment) - epoch_us(started_at)) // 86400000000 AS tenure_days,
    (
        SELECT ifnull(sum(engagement_weight), 0)::BIGINT FROM events AS e
        WHERE e.patron_id = s.patron_id AND e.creator_id = s.creator_id AND event_month = last_month
    ) AS engagement_score,
    (
        SELECT count(DISTINCT transaction_id) FROM ${payment_attempts} AS a
        WHERE a.pledge_id = s.pledge_id AND declined
            AND date_trunc('month', transaction_at) = last_month
    ) AS failed_payments,
    ifnull(posts_last_month, 0) AS creator_posts,
    (epoch_us(moment) - (
        SELECT epoch_us(max(event_at)) FROM events AS e
        WHERE e.patron_id = s.patron_id AND e.creator_id = s.creator_id AND event_at < moment
    )) // 86400000000 AS days_since_event,
    NOT at_close AS churned
FROM snapshots AS s
