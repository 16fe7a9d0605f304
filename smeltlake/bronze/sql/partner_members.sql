-- The non-null top-level members of the partner's lines, judged against the declared schema.
-- uses: partner_lines
SELECT arrival_no, member.key AS name, member.value ->> '$' AS text,
       name IN ('event_id', 'event_type', 'event_timestamp', 'event_value', 'session_duration_seconds',
                'customer_id', 'session_id') AS is_declared,
       CASE name WHEN 'event_value' THEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 WHEN 'session_duration_seconds'
                     THEN member.type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
                 ELSE is_declared AND member.type = 'VARCHAR' END AS fits
FROM partner_lines, json_each(body) AS member
WHERE member.type <> 'NULL'
