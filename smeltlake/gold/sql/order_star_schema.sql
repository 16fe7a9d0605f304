-- uses: orders_current, customers_scd2_history
SELECT order_id, strftime(order_date, '%Y%m%d')::INTEGER AS date_key, product_id, o.customer_id,
       version_no AS customer_version_no, country AS customer_country, status, quantity, revenue
FROM orders_current o
LEFT JOIN customers_scd2_history c
       ON c.customer_id = o.customer_id AND start_at <= created_at AND coalesce(end_at, 'infinity') > created_at
