-- uses: live_orders
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
       order_date, amount::DOUBLE AS revenue
FROM live_orders
