-- uses: checked_records
WITH days AS (
    SELECT dataset, landed_at::DATE AS ingest_date, count(*) AS row_count,
           count(*) FILTER (failed_rules <> '') AS dropped_rows
    FROM checked_records
    GROUP BY ALL
)
SELECT d.dataset, d.ingest_date, d.row_count, d.dropped_rows, d.dropped_rows / d.row_count AS drop_rate,
       sum(recent.dropped_rows) / sum(recent.row_count) AS baseline_rate,
       20 * d.dropped_rows > d.row_count
           AND coalesce(d.dropped_rows * sum(recent.row_count) > 3 * sum(recent.dropped_rows) * d.row_count, true)
           AS is_alert
FROM days d
LEFT JOIN days recent ON recent.dataset = d.dataset AND d.ingest_date - recent.ingest_date BETWEEN 1 AND 7
GROUP BY d.dataset, d.ingest_date, d.row_count, d.dropped_rows
