-- uses: gold_ml_customer_features
SELECT customer_id, total_orders, total_revenue, avg_order_value, completed_orders, total_events, total_sessions,
       purchase_events, days_since_last_order, customer_age, account_age_days, purchase_conversion_rate,
       (dense_rank() OVER (ORDER BY coalesce(customer_country, 'Unknown')) - 1)::INTEGER AS customer_country_enc,
       (dense_rank() OVER (ORDER BY coalesce(customer_segment, 'Unknown')) - 1)::INTEGER AS customer_segment_enc,
       is_churned::INTEGER AS label
FROM gold_ml_customer_features
WHERE is_churned IS NOT NULL
