-- uses: gold_customer_360
SELECT customer_id, total_orders, total_revenue, avg_order_value, completed_orders,
       total_events, total_sessions, purchase_events, days_since_last_order, is_churned,
       age AS customer_age, country AS customer_country, customer_segment,
       (DATE '2025-01-01' - signup_date)::INTEGER AS account_age_days,
       CASE WHEN total_sessions > 0 THEN purchase_events / total_sessions ELSE 0 END AS purchase_conversion_rate
FROM gold_customer_360
