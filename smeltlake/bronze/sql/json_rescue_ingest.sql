-- uses: partner_lines, partner_members
SELECT arrival_no,
       max(text) FILTER (fits AND name = 'event_id') AS event_id,
       max(text) FILTER (fits AND name = 'event_type') AS event_type,
       max(text) FILTER (fits AND name = 'event_timestamp') AS event_timestamp,
       (max(text) FILTER (fits AND name = 'event_value'))::DOUBLE AS event_value,
       (max(text) FILTER (fits AND name = 'session_duration_seconds'))::BIGINT AS session_duration_seconds,
       max(text) FILTER (fits AND name = 'customer_id') AS customer_id,
       max(text) FILTER (fits AND name = 'session_id') AS session_id,
       CASE WHEN body IS NULL THEN 'corrupt' WHEN bool_or(NOT fits) THEN 'rescued' ELSE 'ok' END AS status,
       string_agg(name, ',' ORDER BY name) FILTER (NOT fits) AS rescued_fields,
       CASE WHEN status <> 'ok' THEN line_text END AS raw_line
FROM partner_lines LEFT JOIN partner_members USING (arrival_no)
GROUP BY arrival_no, body, line_text
