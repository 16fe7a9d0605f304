-- uses: order_versions
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
       start_at, end_at, order_date
FROM order_versions
