-- uses: typed_events, priced_changes, typed_customers
WITH customers AS (
    SELECT r AS sent, t AS typed FROM raw_customers r JOIN typed_customers t ON r.arrival_no = t.arrival_no
), cells(dataset, column_name, text, is_readable) AS (
    SELECT 'raw_events', 'event_timestamp', event_timestamp, instant IS NOT NULL FROM typed_events
    UNION ALL
    SELECT 'raw_events', 'event_value', event_value, number IS NOT NULL FROM typed_events
    UNION ALL
    SELECT 'raw_events', 'session_duration_seconds', session_duration_seconds, seconds IS NOT NULL FROM typed_events
    UNION ALL
    SELECT 'raw_cdc_orders', 'unit_price', unit_price, price IS NOT NULL FROM priced_changes
    UNION ALL
    SELECT 'raw_customers', 'signup_date', sent.signup_date, typed.signup_date IS NOT NULL FROM customers
    UNION ALL
    SELECT 'raw_customers', 'age', sent.age, typed.age IS NOT NULL FROM customers
    UNION ALL
    SELECT 'raw_customers', 'lifetime_value', sent.lifetime_value, typed.lifetime_value IS NOT NULL FROM customers
), counted AS (
    SELECT *, text IS NOT NULL AND NOT is_readable AS is_unreadable,
           count(*) OVER (PARTITION BY dataset, column_name, text) AS frequency
    FROM cells
), checked AS (
    SELECT dataset, unnest(names) AS column_name
    FROM (VALUES ('raw_events', ['event_timestamp', 'event_value', 'session_duration_seconds']),
                 ('raw_cdc_orders', ['unit_price']),
                 ('raw_customers', ['signup_date', 'age', 'lifetime_value'])) AS listed(dataset, names)
)
SELECT dataset, column_name, count(frequency) - count(text) AS null_count,
       count(*) FILTER (is_readable) AS readable_count, count(*) FILTER (is_unreadable) AS unreadable_count,
       first(text ORDER BY frequency DESC, text) FILTER (is_unreadable) AS top_unreadable,
       coalesce(max(frequency) FILTER (is_unreadable), 0) AS top_unreadable_count
FROM checked LEFT JOIN counted USING (dataset, column_name)
GROUP BY dataset, column_name
