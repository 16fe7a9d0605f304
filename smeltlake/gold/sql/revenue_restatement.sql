-- uses: live_orders, order_versions_at_close
WITH sides AS (
    SELECT false AS is_new, order_date, status, amount FROM order_versions_at_close WHERE end_at IS NULL
    UNION ALL
    SELECT true, order_date, status, amount FROM live_orders
)
SELECT order_date,
       count(*) FILTER (NOT is_new) AS old_orders,
       count(*) FILTER (is_new) AS new_orders,
       coalesce(sum(amount) FILTER (NOT is_new), 0)::DOUBLE AS old_revenue,
       coalesce(sum(amount) FILTER (is_new), 0)::DOUBLE AS new_revenue,
       coalesce(sum(amount) FILTER (NOT is_new AND status = 'refunded'), 0)::DOUBLE AS old_refunded,
       coalesce(sum(amount) FILTER (is_new AND status = 'refunded'), 0)::DOUBLE AS new_refunded,
       coalesce(sum(if(is_new, amount, -amount)), 0)::DOUBLE AS revenue_change
FROM sides
WHERE order_date < DATE '2024-10-01'
GROUP BY order_date
HAVING (old_orders, old_revenue, old_refunded) <> (new_orders, new_revenue, new_refunded)
