-- uses: monthly_run_dates, orders_by_run_date, typed_customers, silver_events
WITH known AS (
    SELECT * FROM monthly_run_dates JOIN typed_customers ON ingest_date < feature_date
    QUALIFY recency = min(recency) OVER (PARTITION BY feature_date, customer_id)
), bought AS (
    SELECT feature_date, customer_id, count(*) AS total_orders, sum(amount)::DOUBLE AS total_revenue,
           avg(amount) AS avg_order_value, count(*) FILTER (status = 'completed') AS completed_orders,
           (feature_date - max(order_date))::INTEGER AS days_since_last_order
    FROM orders_by_run_date
    GROUP BY feature_date, customer_id
), browsed AS (
    SELECT feature_date, customer_id, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
           nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchase_events
    FROM monthly_run_dates JOIN silver_events ON ingest_date < feature_date
    GROUP BY feature_date, customer_id
)
SELECT feature_date, customer_id, total_orders, total_revenue, avg_order_value, completed_orders,
       total_events, total_sessions, purchase_events, days_since_last_order, days_since_last_order > 90 AS is_churned,
       age AS customer_age, country AS customer_country,
       CASE WHEN total_revenue >= 10000 THEN 'VIP' WHEN total_revenue >= 1000 THEN 'High Value'
            WHEN total_revenue >= 100 THEN 'Regular' ELSE 'Occasional' END AS customer_segment,
       (feature_date - signup_date)::INTEGER AS account_age_days,
       CASE WHEN total_sessions > 0 THEN purchase_events / total_sessions ELSE 0 END AS purchase_conversion_rate
FROM known
LEFT JOIN bought USING (feature_date, customer_id)
LEFT JOIN browsed USING (feature_date, customer_id)
