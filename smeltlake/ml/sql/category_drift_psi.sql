-- uses: feature_backfill_monthly
WITH cells AS (
    SELECT feature_date, 'customer_country' AS feature, customer_country AS value FROM feature_backfill_monthly
    UNION ALL SELECT feature_date, 'customer_segment', customer_segment FROM feature_backfill_monthly
), counted AS (
    SELECT feature, coalesce(value, 'Unknown') AS category,
           count(*) FILTER (feature_date = DATE '2024-06-01') AS old_rows,
           count(*) FILTER (feature_date = DATE '2025-01-01') AS new_rows
    FROM cells
    WHERE feature_date IN (DATE '2024-06-01', DATE '2025-01-01')
    GROUP BY ALL
), shares AS (
    SELECT *, (old_rows + 0.5)::DOUBLE / sum(old_rows + 0.5) OVER (PARTITION BY feature) AS old_share,
              (new_rows + 0.5)::DOUBLE / sum(new_rows + 0.5) OVER (PARTITION BY feature) AS new_share
    FROM counted
)
SELECT feature, sum(old_rows)::BIGINT AS baseline_rows, sum(new_rows)::BIGINT AS current_rows,
       sum((new_share - old_share) * ln(new_share / old_share)) AS psi, psi > 0.2 AS drifted,
       count(*) AS category_count, sum(if(old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows
FROM shares
GROUP BY feature
