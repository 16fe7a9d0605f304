-- uses: silver_customers, live_orders, silver_events
WITH bought AS (
    SELECT customer_id, count(*) AS total_orders, sum(amount)::DOUBLE AS total_revenue, avg(amount) AS avg_order_value,
           max(created_at) AS last_order_date, min(created_at) AS first_order_date,
           count(*) FILTER (status = 'completed') AS completed_orders
    FROM live_orders
    GROUP BY customer_id
), browsed AS (
    SELECT customer_id, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
           nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchase_events,
           max(event_timestamp) AS last_active_date
    FROM silver_events
    GROUP BY customer_id
)
SELECT *,
       CASE WHEN total_revenue >= 10000 THEN 'VIP' WHEN total_revenue >= 1000 THEN 'High Value'
            WHEN total_revenue >= 100 THEN 'Regular' ELSE 'Occasional' END AS customer_segment,
       (DATE '2025-01-01' - last_order_date::DATE)::INTEGER AS days_since_last_order,
       days_since_last_order > 90 AS is_churned
FROM silver_customers LEFT JOIN bought USING (customer_id) LEFT JOIN browsed USING (customer_id)
