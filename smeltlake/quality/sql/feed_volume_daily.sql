WITH arrivals AS (
    SELECT 'landing_events' AS feed, landed_at AS arrived_at FROM landing_events
    UNION ALL SELECT 'bus_records', arrival_timestamp FROM bus_records
    UNION ALL SELECT 'cdc_orders', landed_at FROM cdc_orders
    UNION ALL SELECT 'crm_customers', landed_at FROM crm_customers
    UNION ALL SELECT 'event_json_lines', landed_at FROM event_json_lines
), counted AS (
    SELECT feed, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS arrived FROM arrivals GROUP BY ALL
), calendar AS (
    SELECT feed, unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM counted
    GROUP BY feed
), days AS (
    SELECT feed, arrival_date, coalesce(arrived, 0) AS row_count,
           avg(coalesce(arrived, 0)) OVER (
               PARTITION BY feed ORDER BY arrival_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar LEFT JOIN counted USING (feed, arrival_date)
)
SELECT *, CASE WHEN row_count = 0 THEN 'silent'
               WHEN row_count * 2 < usual_rows THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'normal' END AS volume
FROM days
