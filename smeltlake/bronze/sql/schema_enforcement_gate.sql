-- uses: partner_lines, partner_members
SELECT source_file,
       count(DISTINCT arrival_no) AS line_count,
       count(DISTINCT arrival_no) FILTER (body IS NULL) AS corrupt_lines,
       count(DISTINCT arrival_no) FILTER (is_declared AND NOT fits) AS mistyped_lines,
       count(DISTINCT arrival_no) FILTER (NOT is_declared) AS unknown_field_lines,
       corrupt_lines + mistyped_lines + unknown_field_lines = 0 AS accepted,
       CASE WHEN accepted THEN line_count ELSE 0 END AS rows_written
FROM (SELECT DISTINCT source_file FROM event_json_lines)
LEFT JOIN partner_lines USING (source_file)
LEFT JOIN partner_members USING (arrival_no)
GROUP BY source_file
