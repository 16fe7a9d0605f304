-- uses: feature_backfill_monthly
SELECT later.feature_date, coalesce(earlier.customer_segment, 'New') AS from_segment,
       later.customer_segment AS to_segment, count(*) AS customer_count,
       count(*) FILTER (later.is_churned AND NOT earlier.is_churned) AS newly_churned,
       count(*) FILTER (earlier.is_churned AND NOT later.is_churned) AS reactivated
FROM feature_backfill_monthly later
LEFT JOIN feature_backfill_monthly earlier
       ON earlier.customer_id = later.customer_id AND earlier.feature_date + INTERVAL 1 MONTH = later.feature_date
WHERE later.feature_date >= DATE '2024-03-01'
GROUP BY ALL
