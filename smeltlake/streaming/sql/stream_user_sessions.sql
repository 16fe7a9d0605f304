-- uses: silver_stream_events
WITH events AS (
    SELECT DISTINCT partition_key, sequence_number, user_id, action, arrival_timestamp FROM silver_stream_events
), gaps AS (
    SELECT *, arrival_timestamp - INTERVAL 30 MINUTES
              > lag(arrival_timestamp) OVER (PARTITION BY user_id ORDER BY arrival_timestamp) AS after_gap
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY arrival_timestamp) AS session_no FROM gaps
)
SELECT user_id, min(arrival_timestamp) AS session_start, max(arrival_timestamp) AS session_end,
       count(*) AS event_count, count(*) FILTER (action = 'purchase') AS purchase_count
FROM numbered
GROUP BY user_id, session_no
