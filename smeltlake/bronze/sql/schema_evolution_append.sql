-- uses: partner_lines, partner_members
WITH appended AS (
    SELECT arrival_no, date_trunc('quarter', landed_at)::DATE AS delivery
    FROM partner_lines
    WHERE (body ->> 'event_id') IS NOT NULL AND (body ->> 'event_timestamp') IS NOT NULL
), filled AS (
    SELECT name AS column_name, min(delivery) FILTER (NOT is_declared) AS added_in, count(*) AS filled
    FROM appended JOIN partner_members USING (arrival_no)
    GROUP BY name
), starting AS (
    SELECT unnest(['event_id', 'event_type', 'event_timestamp', 'event_value', 'session_duration_seconds',
                   'customer_id', 'session_id']) AS column_name
)
SELECT column_name, added_in, coalesce(filled, 0) AS filled_rows,
       (SELECT count(*) FROM appended) - filled_rows AS null_rows
FROM starting FULL JOIN filled USING (column_name)
