-- uses: customers_scd2_history, order_versions, silver_events
WITH requests AS (
    SELECT DISTINCT request_id, customer_id, timezone('UTC', scored_at) AS scored_at, churned FROM served_scores
), described AS (
    SELECT request_id, age AS customer_age, country AS customer_country, lifetime_value
    FROM requests JOIN customers_scd2_history USING (customer_id)
    WHERE start_at <= scored_at AND coalesce(end_at, 'infinity') > scored_at
), bought AS (
    SELECT request_id, count(*) AS orders, sum(amount)::DOUBLE AS revenue
    FROM requests JOIN order_versions USING (customer_id)
    WHERE start_at <= scored_at AND coalesce(end_at, 'infinity') > scored_at
    GROUP BY request_id
), browsed AS (
    SELECT request_id, count(*) AS events, max(event_timestamp) AS last_active_at
    FROM requests JOIN silver_events USING (customer_id)
    WHERE event_timestamp <= scored_at
    GROUP BY request_id
)
SELECT requests.*, customer_age, customer_country, lifetime_value, coalesce(orders, 0) AS total_orders,
       coalesce(revenue, 0) AS total_revenue, coalesce(events, 0) AS total_events, last_active_at
FROM requests
LEFT JOIN described USING (request_id)
LEFT JOIN bought USING (request_id)
LEFT JOIN browsed USING (request_id)
