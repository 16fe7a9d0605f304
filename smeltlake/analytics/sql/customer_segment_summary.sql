-- uses: gold_customer_360
SELECT country, customer_segment, count(*) AS customer_count, count(total_orders) AS buyer_count,
       count(*) FILTER (is_churned) AS churned_count, churned_count / nullif(count(is_churned), 0) AS churn_rate,
       sum(p.total_revenue::DECIMAL(24, 8))::DOUBLE AS total_revenue,
       (sum(p.total_revenue::DECIMAL(24, 8)) FILTER (is_churned))::DOUBLE AS churned_revenue,
       median(p.total_revenue) AS median_revenue
FROM gold_customer_360 p
GROUP BY country, customer_segment
