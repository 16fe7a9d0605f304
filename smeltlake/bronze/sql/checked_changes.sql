-- Every landed order change with its ingest stamps and the outcome of each bronze rule.
SELECT * EXCLUDE (landed_at, source_file)
         REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at),
       timezone('UTC', landed_at) AS ingest_timestamp, ingest_timestamp::DATE AS ingest_date, source_file,
       coalesce(operation IN ('INSERT', 'UPDATE', 'DELETE'), false) AS valid_operation,
       order_id IS NOT NULL AS valid_order_id
FROM cdc_orders
