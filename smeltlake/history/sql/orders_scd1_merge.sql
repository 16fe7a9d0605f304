-- uses: live_orders, checked_changes
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at
FROM live_orders o
WHERE NOT EXISTS (SELECT 1 FROM checked_changes t WHERE t.operation = 'TRUNCATE' AND t.updated_at >= o.updated_at)
