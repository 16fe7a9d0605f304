WITH customers AS (
    SELECT model_version, avg(pow(score - churned::INTEGER, 2)) AS loss
    FROM (SELECT DISTINCT * FROM served_scores)
    WHERE customer_id IS NOT NULL AND churned IS NOT NULL AND score BETWEEN 0 AND 1
    GROUP BY model_version, customer_id
), versions AS (
    SELECT model_version, count(*) AS customer_count, avg(loss) AS mean_loss, var_samp(loss) AS loss_variance
    FROM customers
    GROUP BY model_version
)
SELECT v.*, v.mean_loss - c.mean_loss AS loss_difference,
       loss_difference / nullif(sqrt(v.loss_variance / v.customer_count + c.loss_variance / c.customer_count), 0)
           AS z_score,
       CASE WHEN v.model_version = 'v1' THEN 'control' WHEN z_score < -1.96 THEN 'better'
            WHEN z_score > 1.96 THEN 'worse' ELSE 'undecided' END AS verdict
FROM versions v LEFT JOIN versions c ON c.model_version = 'v1' AND v.model_version <> 'v1'
