-- uses: live_orders, order_versions_at_close
WITH earlier AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at
    FROM order_versions_at_close
    WHERE end_at IS NULL
), later AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at FROM live_orders
)
SELECT order_id, if(order_id IN (SELECT order_id FROM later), 'update_preimage', 'delete') AS change_type,
       * EXCLUDE (order_id)
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT order_id, if(order_id IN (SELECT order_id FROM earlier), 'update_postimage', 'insert'), * EXCLUDE (order_id)
FROM (FROM later EXCEPT FROM earlier)
