-- The bronze message table. Bytes that aren't UTF-8 are decoded sequence by sequence.
SELECT partition_key, sequence_number, timezone('UTC', b.arrival_timestamp) AS arrival_timestamp,
       coalesce(try(decode(b.data)), array_to_string(list_transform(
           regexp_extract_all(hex(b.data), '(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'),
           lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS data,
       timezone('UTC', b.arrival_timestamp)::DATE AS ingest_date
FROM bus_records b
WHERE b.data IS NOT NULL
