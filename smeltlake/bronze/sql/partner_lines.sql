-- The partner's non-blank lines; `body` is null unless the line is one well-formed JSON object.
SELECT arrival_no, source_file, timezone('UTC', landed_at) AS landed_at, line_text,
       CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS body
FROM event_json_lines
WHERE trim(line_text, ' ') <> ''
