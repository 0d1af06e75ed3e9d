-- Every mart measure per category and quarter: means of rates and averages, sums of the rest.
SELECT
    creator_category,
    date_trunc('quarter', month_start_date)::DATE AS quarter_start_date,
    count(*) AS creator_months,
    sum(COLUMNS('^(total|active|new|churned)_patrons$|^net_patron_change$'))::BIGINT,
    avg(patron_churn_rate_pct) AS patron_churn_rate_pct,
    sum(COLUMNS('_mrr_usd$|^mrr_change_usd$'))::DECIMAL(20, 2),
    avg(mrr_growth_rate_pct) AS mrr_growth_rate_pct,
    sum(COLUMNS('_(revenue|fees|earnings)_usd$'))::DECIMAL(20, 2),
    avg(collection_rate_pct) AS collection_rate_pct,
    sum(COLUMNS('_transactions$'))::BIGINT,
    sum(declined_amount_usd)::DECIMAL(20, 2) AS declined_amount_usd,
    avg(decline_rate_pct) AS decline_rate_pct,
    sum(COLUMNS('^tier_'))::BIGINT,
    avg(avg_pledge_amount_usd) AS avg_pledge_amount_usd,
    sum(COLUMNS('posts|^total_(views|likes|comments|engagement_score)$|^engaged_'))::BIGINT,
    avg(patron_engagement_rate_pct) AS patron_engagement_rate_pct
FROM ${creator_monthly_performance}
GROUP BY creator_category, quarter_start_date
