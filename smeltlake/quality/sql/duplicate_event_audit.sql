-- uses: typed_events
SELECT event_id, count(*) AS copy_count,
       count(DISTINCT (event_type, event_timestamp, event_value, session_duration_seconds,
                       customer_id, session_id, page_url)) AS variant_count,
       count(DISTINCT source_file) AS file_count,
       min(ingest_timestamp) AS first_landed_at, max(ingest_timestamp) AS last_landed_at,
       bool_or(copy_no = 1 AND NOT valid_event_type) AND bool_or(valid_event_type) AS valid_copy_lost
FROM typed_events
GROUP BY event_id
HAVING copy_count > 1
