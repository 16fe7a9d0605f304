-- uses: typed_events
SELECT event_id, arrival_no, event_type, instant AS event_timestamp, number AS event_value, customer_id, session_id,
       count(*) OVER (PARTITION BY event_id) AS copy_count
FROM typed_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY instant DESC NULLS LAST, arrival_no DESC) = 1
    AND valid_event_type
