-- uses: bronze_bus_ingest
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(data)) = 'OBJECT' THEN data END AS body FROM bronze_bus_ingest
)
SELECT partition_key, sequence_number, arrival_timestamp,
       body ->> 'user_id' AS user_id, body ->> 'action' AS action,
       CASE WHEN json_type(body, 'properties') = 'OBJECT'
            THEN json_extract(body, 'properties')::MAP(VARCHAR, VARCHAR) END AS properties,
       CASE WHEN json_type(body, 'ts') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'ts' AS BIGINT) END AS client_timestamp_ms,
       ingest_date AS event_date,
       epoch_ms(date_trunc('second', arrival_timestamp)) - client_timestamp_ms AS latency_ms
FROM objects
WHERE user_id IS NOT NULL AND action IS NOT NULL
