-- Every bronze event with its text read as a time and as numbers, and its place among the copies of its id.
-- uses: raw_events
SELECT *,
       CASE WHEN regexp_full_match(event_timestamp,
                ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)) *')
            THEN timezone('UTC', try_cast(trim(event_timestamp) AS TIMESTAMPTZ))
            WHEN regexp_full_match(event_timestamp,
                ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            THEN try_cast(trim(event_timestamp) AS TIMESTAMP) END AS instant,
       CASE WHEN regexp_full_match(event_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(event_value AS DOUBLE) END AS number,
       try_cast(regexp_extract(session_duration_seconds, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS seconds,
       coalesce(event_type IN ('click', 'view', 'purchase', 'search', 'error'), false) AS valid_event_type,
       row_number() OVER (PARTITION BY event_id ORDER BY ingest_timestamp, arrival_no) AS copy_no
FROM raw_events
