-- uses: gold_ml_customer_features, silver_stream_events
WITH stored(dataset, customer_id) AS (
    SELECT 'raw_events', customer_id FROM raw_events
    UNION ALL SELECT 'raw_bus_records', partition_key FROM bronze_bus_ingest
    UNION ALL SELECT 'raw_cdc_orders', customer_id FROM raw_cdc_orders
    UNION ALL SELECT 'raw_customers', customer_id FROM raw_customers
    UNION ALL SELECT 'silver_events', customer_id FROM silver_events
    UNION ALL SELECT 'silver_orders', customer_id FROM order_versions
    UNION ALL SELECT 'silver_customers', customer_id FROM silver_customers
    UNION ALL SELECT 'silver_stream_events', partition_key FROM silver_stream_events
    UNION ALL SELECT 'gold_customer_360', customer_id FROM gold_customer_360
    UNION ALL SELECT 'gold_ml_customer_features', customer_id FROM gold_ml_customer_features
)
SELECT dataset, count(*) AS rows_before, count(requested_id) AS rows_erased, rows_before - rows_erased AS rows_after,
       count(DISTINCT requested_id) AS customers_erased
FROM stored
LEFT JOIN (SELECT DISTINCT customer_id AS requested_id FROM erasure_requests) ON requested_id = customer_id
GROUP BY dataset
