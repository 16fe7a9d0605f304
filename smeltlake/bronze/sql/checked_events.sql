-- Every landed event with its ingest stamps and the outcome of each bronze rule.
SELECT * EXCLUDE (landed_at, source_file),
       timezone('UTC', landed_at) AS ingest_timestamp, ingest_timestamp::DATE AS ingest_date, source_file,
       event_id IS NOT NULL AS valid_event_id,
       event_timestamp IS NOT NULL AS valid_timestamp
FROM landing_events
