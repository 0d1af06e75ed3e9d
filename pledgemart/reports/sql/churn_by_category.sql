-- Mean churn and collection rates per category.
SELECT
    creator_category,
    round(avg(patron_churn_rate_pct)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_churn_rate,
    round(avg(collection_rate_pct)::DECIMAL(28, 10), 2)::DECIMAL(20, 2) AS avg_collection_rate,
    sum(churned_patrons)::BIGINT AS total_churned
FROM ${creator_monthly_performance}
GROUP BY ALL
