-- uses: live_orders
SELECT order_date, sum(amount)::DOUBLE AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, avg(amount) AS avg_order_value,
       (sum(amount) FILTER (status = 'completed'))::DOUBLE AS completed_revenue,
       (sum(amount) FILTER (status = 'refunded'))::DOUBLE AS refunded_revenue,
       count(*) FILTER (status = 'refunded') AS refund_count,
       refund_count / total_orders AS refund_rate
FROM live_orders
GROUP BY order_date
