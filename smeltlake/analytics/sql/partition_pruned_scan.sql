-- uses: silver_events
SELECT event_date, event_hour, event_type, is_weekend, count(*) AS event_count,
       count(DISTINCT customer_id) AS unique_customers, sum(event_value::DECIMAL(24, 8))::DOUBLE AS total_value
FROM silver_events
WHERE event_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-08'
GROUP BY ALL
