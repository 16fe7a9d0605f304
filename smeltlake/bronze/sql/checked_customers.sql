-- Every landed customer record with its ingest stamps and the outcome of each bronze rule.
SELECT * EXCLUDE (landed_at, source_file),
       timezone('UTC', landed_at) AS ingest_timestamp, ingest_timestamp::DATE AS ingest_date, source_file,
       customer_id IS NOT NULL AS valid_customer_id,
       coalesce(email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%', false) AS valid_email_format
FROM crm_customers
