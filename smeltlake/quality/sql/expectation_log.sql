-- uses: checked_changes, typed_events, silver_customers, silver_stream_events
WITH counts(dataset, rule_name, passed, checked) AS (
    SELECT 'raw_events', 'valid_event_id', count(*) FILTER (valid_event_id), count(*) FROM checked_events
    UNION ALL
    SELECT 'raw_events', 'valid_timestamp', count(*) FILTER (valid_timestamp), count(*) FROM checked_events
    UNION ALL
    SELECT 'raw_bus_records', 'valid_payload', count(data), count(*) FROM bus_records
    UNION ALL
    SELECT 'raw_cdc_orders', 'valid_operation', count(*) FILTER (valid_operation), count(*) FROM checked_changes
    UNION ALL
    SELECT 'raw_cdc_orders', 'valid_order_id', count(*) FILTER (valid_order_id), count(*) FROM checked_changes
    UNION ALL
    SELECT 'raw_customers', 'valid_customer_id', count(*) FILTER (valid_customer_id), count(*) FROM checked_customers
    UNION ALL
    SELECT 'raw_customers', 'valid_email_format', count(*) FILTER (valid_email_format), count(*) FROM checked_customers
    UNION ALL
    SELECT 'silver_events', 'valid_event_type', count(*) FILTER (valid_event_type), count(*)
    FROM typed_events WHERE copy_no = 1
    UNION ALL
    SELECT 'silver_events', 'positive_value', count(*) FILTER (number >= 0), count(*)
    FROM typed_events WHERE copy_no = 1
    UNION ALL
    SELECT 'silver_customers', 'valid_customer_id', count(customer_id), count(*) FROM silver_customers
    UNION ALL
    SELECT 'silver_customers', 'valid_country', count(country), count(*) FROM silver_customers
    UNION ALL
    SELECT 'silver_stream_events', 'valid_payload', (SELECT count(*) FROM silver_stream_events), count(*)
    FROM bronze_bus_ingest
)
SELECT dataset, rule_name, if(rule_name IN ('positive_value', 'valid_country'), 'warn', 'drop') AS action,
       passed, checked - passed AS failed, failed / nullif(checked, 0) AS failure_rate
FROM counts
