-- uses: checked_changes
WITH repaired AS (
    SELECT * REPLACE (CASE WHEN upper(trim(operation, ' ')) IN ('INSERT', 'I') THEN 'INSERT'
                           WHEN upper(trim(operation, ' ')) IN ('UPDATE', 'U', 'UPSERT') THEN 'UPDATE'
                           WHEN upper(trim(operation, ' ')) IN ('DELETE', 'D') THEN 'DELETE'
                           ELSE operation END AS operation)
    FROM checked_changes
    WHERE NOT (valid_operation AND valid_order_id)
), judged AS (
    SELECT *, coalesce(operation IN ('INSERT', 'UPDATE', 'DELETE'), false) AS valid_now FROM repaired
)
SELECT arrival_no, order_id AS record_key, operation,
       concat_ws(',', if(valid_operation, NULL, 'valid_operation'),
                      if(valid_order_id, NULL, 'valid_order_id')) AS failed_rules,
       valid_now AND valid_order_id AS was_replayed,
       nullif(concat_ws(',', if(valid_now, NULL, 'valid_operation'),
                             if(valid_order_id, NULL, 'valid_order_id')), '') AS still_failing
FROM judged
