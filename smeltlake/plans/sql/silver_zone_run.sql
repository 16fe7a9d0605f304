-- uses: silver_events, order_versions, order_versions_at_close, silver_customers, silver_stream_events
WITH first_state(dataset, customer_id, is_current) AS (
    SELECT 'silver_events', customer_id, true FROM silver_events WHERE ingest_date < DATE '2024-10-01'
    UNION ALL
    SELECT 'silver_orders', customer_id, end_at IS NULL FROM order_versions_at_close
    UNION ALL
    SELECT DISTINCT 'silver_customers', customer_id, true FROM raw_customers WHERE ingest_date < DATE '2024-10-01'
    UNION ALL
    SELECT 'silver_stream_events', user_id, true FROM silver_stream_events WHERE event_date < DATE '2024-12-29'
), final_state(dataset, customer_id, is_current) AS (
    SELECT 'silver_events', customer_id, true FROM silver_events
    UNION ALL SELECT 'silver_orders', customer_id, end_at IS NULL FROM order_versions
    UNION ALL SELECT 'silver_customers', customer_id, true FROM silver_customers
    UNION ALL SELECT 'silver_stream_events', user_id, true FROM silver_stream_events
)
SELECT run_no, dataset, count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
       count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT 1 AS run_no, * FROM first_state UNION ALL SELECT unnest([2, 3]), * FROM final_state)
GROUP BY run_no, dataset
