-- uses: typed_events
SELECT event_id, event_type, instant AS event_timestamp, number AS event_value, seconds AS session_duration_seconds,
       customer_id, session_id, page_url, ingest_date,
       instant::DATE AS event_date, hour(instant)::INTEGER AS event_hour, isodow(instant) > 5 AS is_weekend
FROM typed_events
WHERE copy_no = 1 AND valid_event_type
