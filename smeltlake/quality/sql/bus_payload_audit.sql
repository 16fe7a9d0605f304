-- uses: bronze_bus_ingest
WITH bodies AS (
    SELECT DISTINCT partition_key, sequence_number, CASE WHEN try(json_type(data)) = 'OBJECT' THEN data END AS body
    FROM bronze_bus_ingest
)
SELECT timezone('UTC', arrival_timestamp)::DATE AS arrival_date,
       CASE WHEN data IS NULL THEN 'missing'
            WHEN octet_length(data) = 0 THEN 'empty'
            WHEN (body ->> 'user_id') IS NOT NULL AND (body ->> 'action') IS NOT NULL THEN 'usable'
            WHEN body IS NOT NULL THEN 'incomplete'
            WHEN try(decode(data)) IS NULL THEN 'not_utf8'
            ELSE 'not_an_object' END AS payload_kind,
       count(*) AS row_count,
       count(*) - count(DISTINCT (partition_key, sequence_number)) AS reread_rows,
       max(octet_length(data))::INTEGER AS largest_bytes
FROM bus_records LEFT JOIN bodies USING (partition_key, sequence_number)
GROUP BY ALL
