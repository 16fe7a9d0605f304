-- uses: typed_events
SELECT ingest_date, count(*) AS checked_rows,
       count(*) FILTER (NOT valid_event_type) AS dropped_rows,
       count(*) FILTER (valid_event_type) AS written_rows,
       count(*) FILTER (number IS NULL OR number < 0) AS warned_rows,
       count(*) FILTER (valid_event_type AND (number IS NULL OR number < 0)) AS warned_written_rows
FROM typed_events
WHERE copy_no = 1
GROUP BY ingest_date
