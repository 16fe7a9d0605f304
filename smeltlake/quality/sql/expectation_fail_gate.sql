-- uses: checked_changes
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (NOT valid_operation) AS bad_operations,
       count(*) FILTER (NOT valid_order_id) AS missing_order_ids,
       min(arrival_no) FILTER (NOT (valid_operation AND valid_order_id)) AS first_bad_arrival_no,
       if(bad_operations + missing_order_ids > 0, 'failed', 'committed') AS outcome,
       if(outcome = 'failed', 0, row_count) AS rows_committed
FROM checked_changes
GROUP BY source_file
