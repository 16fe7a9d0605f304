-- uses: silver_events
WITH sessions AS (
    SELECT min(event_date) AS session_date, count(*) AS events, list(DISTINCT event_type) AS types,
           max(session_duration_seconds) AS seconds
    FROM silver_events
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY session_id
)
SELECT session_date, isodow(session_date) > 5 AS is_weekend, count(*) AS session_count,
       sum(events)::BIGINT AS event_count,
       count(*) FILTER (list_contains(types, 'purchase')) AS purchase_sessions,
       count(*) FILTER (list_contains(types, 'error')) AS error_sessions,
       purchase_sessions / session_count AS conversion_rate, avg(seconds) AS avg_session_seconds
FROM sessions
GROUP BY session_date
