-- uses: live_orders
SELECT order_date, status, count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue
FROM live_orders
GROUP BY order_date, status
