-- uses: live_orders
SELECT product_id, date_trunc('month', created_at)::DATE AS analysis_month,
       sum(quantity)::BIGINT AS units_sold, sum(amount)::DOUBLE AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_buyers, avg(price) AS avg_selling_price,
       (rank() OVER (PARTITION BY analysis_month ORDER BY sum(amount) DESC NULLS LAST))::INTEGER AS revenue_rank
FROM live_orders
GROUP BY product_id, analysis_month
