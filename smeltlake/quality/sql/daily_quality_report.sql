-- uses: raw_events, raw_cdc_orders, raw_customers, bronze_bus_ingest
WITH cells AS (
    SELECT 'raw_events' AS dataset, *
    FROM (SELECT * EXCLUDE (arrival_no, source_file, ingest_timestamp, ingest_date) FROM raw_events)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_cdc_orders', *
    FROM (SELECT COLUMNS(* EXCLUDE (arrival_no, source_file, ingest_timestamp, ingest_date))::VARCHAR
          FROM raw_cdc_orders)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT * EXCLUDE (arrival_no, source_file, ingest_timestamp, ingest_date) FROM raw_customers)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_bus_records', *
    FROM (SELECT COLUMNS(* EXCLUDE (ingest_date))::VARCHAR FROM bronze_bus_ingest)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), shown AS (
    SELECT *, if(column_name = 'quantity', try_cast(text AS BIGINT), 0) AS number,
           CASE WHEN column_name IN ('created_at', 'updated_at', 'arrival_timestamp') THEN text[:19]
                WHEN column_name NOT IN ('email', 'phone', 'ssn', 'date_of_birth') THEN text END AS public_text
    FROM cells
), profiled AS (
    SELECT dataset, column_name
    FROM (SELECT 'raw_events' AS dataset, * FROM (DESCRIBE landing_events)
          UNION ALL SELECT 'raw_cdc_orders', * FROM (DESCRIBE cdc_orders)
          UNION ALL SELECT 'raw_customers', * FROM (DESCRIBE crm_customers)
          UNION ALL SELECT 'raw_bus_records', * FROM (DESCRIBE bus_records))
    WHERE column_name NOT IN ('arrival_no', 'source_file', 'landed_at')
)
SELECT dataset, column_name, count(shown.dataset) AS row_count, row_count - count(text) AS null_count,
       null_count / nullif(row_count, 0) AS null_rate, count(DISTINCT text) AS distinct_count,
       arg_min(public_text, (number, text)) AS min_value, arg_max(public_text, (number, text)) AS max_value
FROM profiled LEFT JOIN shown USING (dataset, column_name)
GROUP BY dataset, column_name
