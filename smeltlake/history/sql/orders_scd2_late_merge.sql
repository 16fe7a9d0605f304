-- uses: order_versions, order_versions_at_close
WITH earlier AS (
    SELECT order_id, start_at, end_at AS old_end_at,
           struct_pack(customer_id, product_id, quantity, unit_price, status, created_at) AS was
    FROM order_versions_at_close
), later AS (
    SELECT order_id, start_at, end_at AS new_end_at,
           struct_pack(customer_id, product_id, quantity, unit_price, status, created_at) AS became
    FROM order_versions
)
SELECT order_id, start_at,
       CASE WHEN was IS NULL THEN 'inserted' WHEN became IS NULL THEN 'removed' ELSE 'updated' END AS merge_action,
       unnest(coalesce(became, was)), old_end_at, new_end_at
FROM earlier FULL JOIN later USING (order_id, start_at)
WHERE was IS DISTINCT FROM became OR old_end_at IS DISTINCT FROM new_end_at
