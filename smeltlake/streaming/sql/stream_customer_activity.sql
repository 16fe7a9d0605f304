-- uses: silver_events
SELECT customer_id, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
       nullif(count(*) FILTER (event_type = 'purchase'), 0) AS purchase_events,
       max(event_timestamp) AS last_active_date
FROM silver_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id
