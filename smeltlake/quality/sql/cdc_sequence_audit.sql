-- uses: raw_cdc_orders
WITH changes AS (
    SELECT *, max(updated_at) OVER (PARTITION BY order_id ORDER BY arrival_no) AS latest_so_far,
           min(updated_at) FILTER (operation = 'DELETE') OVER (PARTITION BY order_id) AS first_delete
    FROM raw_cdc_orders
)
SELECT order_id, count(*) AS change_count, count(*) - count(updated_at) AS unsequenced_changes,
       count(*) FILTER (updated_at < latest_so_far) AS out_of_order_changes,
       count(updated_at) - count(DISTINCT updated_at) AS tied_changes,
       count(*) FILTER (operation <> 'DELETE' AND updated_at > first_delete) AS changes_after_delete,
       count(*) FILTER (operation = 'INSERT') = 0 AS missing_insert
FROM changes
GROUP BY order_id
HAVING missing_insert OR unsequenced_changes + out_of_order_changes + tied_changes + changes_after_delete > 0
