-- uses: live_orders, order_versions_at_close, raw_customers
WITH orders_known AS (
    SELECT 1 AS run_no, DATE '2024-10-01' AS run_date, customer_id, product_id, order_date, amount
    FROM order_versions_at_close
    WHERE end_at IS NULL
    UNION ALL
    SELECT 2, DATE '2025-01-01', customer_id, product_id, order_date, amount FROM live_orders
), customers_known AS (
    SELECT 1 AS run_no, customer_id FROM raw_customers WHERE ingest_date < DATE '2024-10-01'
    UNION
    SELECT 2, customer_id FROM raw_customers
), gold_rows(run_no, dataset, orders, amount, churned) AS (
    SELECT run_no, 'gold_daily_revenue', count(*), sum(amount), NULL FROM orders_known GROUP BY run_no, order_date
    UNION ALL
    SELECT run_no, 'gold_product_performance', count(*), sum(amount), NULL
    FROM orders_known
    GROUP BY run_no, product_id, date_trunc('month', order_date)
    UNION ALL
    SELECT run_no, unnest(['gold_customer_360', 'gold_ml_customer_features']), nullif(count(run_date), 0), sum(amount),
           if(min(run_date - order_date) > 90, 1, 0)
    FROM customers_known LEFT JOIN orders_known USING (run_no, customer_id)
    GROUP BY run_no, customer_id
)
SELECT run_no, dataset, count(*) AS row_count, sum(orders)::BIGINT AS order_total,
       sum(amount)::DOUBLE AS revenue_total, sum(churned)::BIGINT AS churned_customers
FROM gold_rows
GROUP BY run_no, dataset
