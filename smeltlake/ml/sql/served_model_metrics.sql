WITH judged AS (
    SELECT DISTINCT * FROM served_scores WHERE NOT isnan(score) AND churned IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score)
              + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS middle_rank
    FROM judged
), counts AS (
    SELECT model_version,
           count(*) FILTER (churned AND score > 0.5) AS true_positives,
           count(*) FILTER (NOT churned AND score > 0.5) AS false_positives,
           count(*) FILTER (NOT churned AND score <= 0.5) AS true_negatives,
           count(*) FILTER (churned AND score <= 0.5) AS false_negatives,
           (avg(middle_rank) FILTER (churned) - (count(*) FILTER (churned) + 1) / 2)
               / nullif(count(*) FILTER (NOT churned), 0) AS roc_auc
    FROM ranked
    GROUP BY model_version
)
SELECT * EXCLUDE (roc_auc),
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       roc_auc
FROM counts
