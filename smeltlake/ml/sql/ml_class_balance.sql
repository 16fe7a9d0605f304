-- uses: gold_ml_customer_features
SELECT is_churned, count(*) AS customer_count,
       nullif(count(is_churned), 0) / sum(count(is_churned)) OVER () AS labelled_share,
       count(*) / sum(count(*)) OVER () AS overall_share
FROM gold_ml_customer_features
GROUP BY is_churned
