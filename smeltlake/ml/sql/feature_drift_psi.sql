-- uses: feature_backfill_monthly
WITH cells AS (
    SELECT feature_date, feature, if(value IS NULL, 0, 1 + len(list_filter(
               [0.25, 1, 2, 4, 10, 30, 50, 100, 365, 1000], lambda edge: edge <= round(value, 10)))) AS bin
    FROM (SELECT feature_date,
                 COLUMNS(* EXCLUDE (feature_date, customer_id, is_churned, customer_country, customer_segment))::DOUBLE
          FROM feature_backfill_monthly)
         UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (feature_date))))
    WHERE feature_date IN (DATE '2024-06-01', DATE '2025-01-01')
), bins AS (
    SELECT feature, count(*) FILTER (is_baseline) AS baseline_rows, count(*) FILTER (NOT is_baseline) AS current_rows,
           (count(*) FILTER (is_baseline AND bin = each_bin) + 0.5) / (baseline_rows + 6) AS baseline_share,
           (count(*) FILTER (NOT is_baseline AND bin = each_bin) + 0.5) / (current_rows + 6) AS current_share
    FROM (SELECT *, feature_date = DATE '2024-06-01' AS is_baseline, unnest(range(12)) AS each_bin FROM cells)
    GROUP BY feature, each_bin
)
SELECT feature, baseline_rows, current_rows,
       sum((current_share - baseline_share) * ln(current_share / baseline_share)) AS psi, psi > 0.2 AS drifted
FROM bins
GROUP BY feature, baseline_rows, current_rows
