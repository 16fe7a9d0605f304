-- uses: live_orders, silver_events, silver_customers
SELECT customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_id'
            WHEN customer_id IN (SELECT customer_id FROM crm_customers) THEN 'rejected' ELSE 'unknown' END AS reason,
       count(order_id) AS order_count, sum(amount)::DOUBLE AS revenue, count(event_id) AS event_count
FROM (SELECT customer_id, order_id, amount FROM live_orders
      UNION ALL BY NAME
      SELECT customer_id, event_id FROM silver_events)
ANTI JOIN silver_customers USING (customer_id)
GROUP BY customer_id
