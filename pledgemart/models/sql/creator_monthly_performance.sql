-- The mart: every creator with every month of transactions, from the first pledge's month on.
-- The build time, updated_at, differs from run to run and is left out.
WITH content AS (
    SELECT
        creator_id,
        date_trunc('month', published_at)::DATE AS month_start_date,
        count(DISTINCT post_id) AS posts,
        count(DISTINCT post_id) FILTER (access_level = 'patrons_only') AS paywalled,
        count(DISTINCT post_id) FILTER (access_level = 'public') AS free
    FROM posts
    GROUP BY ALL
), visits AS (
    SELECT
        creator_id,
        event_month::DATE AS month_start_date,
        histogram(event_type) AS by_type,
        count(DISTINCT patron_id) AS visitors,
        sum(engagement_weight) AS score
    FROM ${stg_engagement_events}
    GROUP BY ALL
), joined AS (
    SELECT
        *,
        if(prev_patrons > 0, 100 * churned_patrons / prev_patrons, 0) AS churn,
        if(prev_mrr > 0, 100 * (gross_mrr_usd - prev_mrr) / prev_mrr, NULL) AS growth,
        if(gross_mrr_usd > 0, 100 * gross_revenue_usd / gross_mrr_usd, NULL) AS collection,
        if(active_patrons > 0, 100 * visitors / active_patrons, NULL) AS engagement
    FROM creators
    JOIN (
        SELECT date_trunc('month', transaction_at)::DATE FROM payment_transactions GROUP BY ALL
    ) AS calendar (month_start_date)
        ON first_pledge_received_at < month_start_date + INTERVAL 1 MONTH
    LEFT JOIN ${monthly_pledge_metrics} USING (creator_id, month_start_date)
    LEFT JOIN ${stream_creator_revenue} USING (creator_id, month_start_date)
    LEFT JOIN content USING (creator_id, month_start_date)
    LEFT JOIN visits USING (creator_id, month_start_date)
)
SELECT
    md5(creator_id || '-' || month_start_date) AS creator_month_key,
    creator_id,
    month_start_date,
    creator_name,
    category AS creator_category,
    ifnull(plan_type, 'pro') AS plan_type,
    country_code AS creator_country,
    ifnull(total_patrons, 0) AS total_patrons,
    ifnull(active_patrons, 0) AS active_patrons,
    ifnull(new_patrons, 0) AS new_patrons,
    ifnull(churned_patrons, 0) AS churned_patrons,
    ifnull(active_patrons - ifnull(prev_patrons, 0), 0) AS net_patron_change,
    round(churn::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS patron_churn_rate_pct,
    ifnull(gross_mrr_usd, 0) AS gross_mrr_usd,
    ifnull(new_mrr_usd, 0) AS new_mrr_usd,
    ifnull(churned_mrr_usd, 0) AS churned_mrr_usd,
    ifnull(gross_mrr_usd - ifnull(prev_mrr, 0), 0)::DECIMAL(20, 2) AS mrr_change_usd,
    round(growth::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS mrr_growth_rate_pct,
    ifnull(gross_revenue_usd, 0) AS gross_revenue_usd,
    ifnull(platform_fees_usd, 0) AS platform_fees_usd,
    ifnull(processing_fees_usd, 0) AS processing_fees_usd,
    ifnull(net_creator_earnings_usd, 0) AS net_creator_earnings_usd,
    round(collection::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS collection_rate_pct,
    ifnull(successful_transactions, 0) AS successful_transactions,
    ifnull(failed_transactions, 0) AS failed_transactions,
    ifnull(declined_amount_usd, 0) AS declined_amount_usd,
    ifnull(decline_rate_pct, 0) AS decline_rate_pct,
    ifnull(tier_1_patrons, 0) AS tier_1_patrons,
    ifnull(tier_2_patrons, 0) AS tier_2_patrons,
    ifnull(tier_3_plus_patrons, 0) AS tier_3_plus_patrons,
    ifnull(avg_pledge_amount_usd, 0) AS avg_pledge_amount_usd,
    ifnull(posts, 0) AS posts_published,
    ifnull(paywalled, 0) AS paywalled_posts,
    ifnull(free, 0) AS free_posts,
    ifnull(by_type['view'], 0)::BIGINT AS total_views,
    ifnull(by_type['like'], 0)::BIGINT AS total_likes,
    ifnull(by_type['comment'], 0)::BIGINT AS total_comments,
    ifnull(visitors, 0) AS engaged_patrons,
    ifnull(score, 0)::BIGINT AS total_engagement_score,
    round(engagement::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS patron_engagement_rate_pct
FROM joined
