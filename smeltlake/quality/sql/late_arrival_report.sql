-- uses: typed_events, raw_cdc_orders
WITH delays AS (
    SELECT 'raw_events' AS dataset, ingest_date, (epoch_us(ingest_timestamp) - epoch_us(instant)) / 3600e6 AS hours
    FROM typed_events
    UNION ALL
    SELECT 'raw_cdc_orders', ingest_date, (epoch_us(ingest_timestamp) - epoch_us(updated_at)) / 3600e6
    FROM raw_cdc_orders
)
SELECT dataset, date_trunc('month', ingest_date)::DATE AS ingest_month,
       CASE WHEN hours IS NULL THEN 'unknown' WHEN hours < 0 THEN 'future' WHEN hours < 12 THEN 'under_12h'
            WHEN hours < 48 THEN 'under_2d' WHEN hours < 168 THEN 'under_7d' WHEN hours < 720 THEN 'under_30d'
            ELSE 'older' END AS delay_band,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY dataset, ingest_month) AS row_share
FROM delays
GROUP BY dataset, ingest_month, delay_band
