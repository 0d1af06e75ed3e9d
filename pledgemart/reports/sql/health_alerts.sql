-- Every rate beyond its alert threshold.
SELECT * FROM (
    SELECT
        creator_id,
        month_start_date,
        unnest(['patron_churn_rate_pct', 'collection_rate_pct', 'decline_rate_pct']) AS metric,
        unnest([patron_churn_rate_pct, collection_rate_pct, decline_rate_pct]) AS metric_value,
        unnest([10, 90, 15])::DECIMAL(20, 2) AS threshold
    FROM ${creator_monthly_performance}
)
WHERE if(metric = 'collection_rate_pct', metric_value < threshold, metric_value > threshold)
