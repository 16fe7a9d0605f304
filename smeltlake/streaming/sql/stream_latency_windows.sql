-- uses: silver_stream_events
SELECT time_bucket(INTERVAL 15 MINUTES, arrival_timestamp) - to_minutes(15 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, action, count(*) AS event_count,
       count(*) FILTER (latency_ms > 5000) AS slow_count, count(*) FILTER (latency_ms < 0) AS negative_count,
       min(latency_ms) AS min_latency_ms, avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest(range(4)) AS step FROM silver_stream_events)
GROUP BY window_start, action
