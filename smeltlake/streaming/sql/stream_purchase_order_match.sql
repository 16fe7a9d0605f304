-- uses: silver_events, raw_cdc_orders
SELECT event_id, e.customer_id, event_timestamp, count(DISTINCT o.order_id) AS matching_orders,
       first(o.order_id ORDER BY abs(epoch_us(created_at) - epoch_us(event_timestamp)), o.order_id) AS order_id
FROM silver_events e
LEFT JOIN (SELECT * FROM raw_cdc_orders WHERE operation = 'INSERT') o
       ON o.customer_id = e.customer_id
      AND created_at BETWEEN event_timestamp - INTERVAL 10 MINUTES AND event_timestamp + INTERVAL 10 MINUTES
WHERE event_type = 'purchase'
GROUP BY event_id, e.customer_id, event_timestamp
