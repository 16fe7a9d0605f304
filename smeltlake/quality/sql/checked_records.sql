-- The records of the three file feeds, each with the names of the bronze rules that it breaks.
-- uses: checked_events, checked_changes, checked_customers
SELECT 'raw_events' AS dataset, arrival_no, source_file, ingest_timestamp AS landed_at, event_id AS record_key,
       concat_ws(',', if(valid_event_id, NULL, 'valid_event_id'),
                      if(valid_timestamp, NULL, 'valid_timestamp')) AS failed_rules
FROM checked_events
UNION ALL
SELECT 'raw_cdc_orders', arrival_no, source_file, ingest_timestamp, order_id,
       concat_ws(',', if(valid_operation, NULL, 'valid_operation'), if(valid_order_id, NULL, 'valid_order_id'))
FROM checked_changes
UNION ALL
SELECT 'raw_customers', arrival_no, source_file, ingest_timestamp, customer_id,
       concat_ws(',', if(valid_customer_id, NULL, 'valid_customer_id'),
                      if(valid_email_format, NULL, 'valid_email_format'))
FROM checked_customers
