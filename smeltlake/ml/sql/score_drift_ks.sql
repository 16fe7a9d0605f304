WITH scores AS (
    SELECT DISTINCT request_id, model_version, score,
                    date_trunc('month', timezone('UTC', scored_at))::DATE AS score_month
    FROM served_scores
    WHERE score BETWEEN 0 AND 1
), pooled AS (
    SELECT model_version, score_month, score, true AS is_own FROM scores
    UNION ALL
    SELECT model_version, (score_month + INTERVAL 1 MONTH)::DATE, score, false FROM scores
), gaps AS (
    SELECT *, count(*) FILTER (is_own) OVER so_far / nullif(count(*) FILTER (is_own) OVER both_months, 0)
              - count(*) FILTER (NOT is_own) OVER so_far / nullif(count(*) FILTER (NOT is_own) OVER both_months, 0) AS gap
    FROM pooled
    WINDOW both_months AS (PARTITION BY model_version, score_month), so_far AS (both_months ORDER BY score)
)
SELECT model_version, score_month, count(*) FILTER (is_own) AS request_count,
       count(*) FILTER (NOT is_own) AS previous_count, avg(score) FILTER (is_own) AS mean_score,
       max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY model_version, score_month
HAVING request_count > 0
