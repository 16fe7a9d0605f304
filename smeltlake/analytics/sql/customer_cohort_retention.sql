-- uses: live_orders
WITH dated AS (
    SELECT customer_id, amount, date_trunc('month', order_date)::DATE AS order_month,
           min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM live_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, datediff('month', cohort_month, order_month)::INTEGER AS months_later,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
       cohort_size, active_customers / cohort_size AS retention_rate
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
