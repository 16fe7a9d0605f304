-- uses: gold_product_performance
WITH ranked AS (
    SELECT analysis_month, product_id,
           (rank() OVER (PARTITION BY analysis_month ORDER BY total_revenue DESC))::INTEGER AS revenue_rank,
           total_revenue, units_sold,
           total_revenue / nullif(round(sum(total_revenue) OVER (PARTITION BY analysis_month), 8), 0) AS revenue_share
    FROM gold_product_performance
    WHERE product_id IS NOT NULL AND analysis_month IS NOT NULL AND total_revenue IS NOT NULL
)
SELECT ranked.*, earlier.revenue_rank AS previous_rank, earlier.total_revenue AS previous_revenue
FROM ranked
LEFT JOIN ranked earlier
       ON earlier.product_id = ranked.product_id AND earlier.analysis_month + INTERVAL 1 MONTH = ranked.analysis_month
WHERE ranked.revenue_rank <= 10
