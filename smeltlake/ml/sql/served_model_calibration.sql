SELECT model_version, least(floor(score * 10), 9)::INTEGER + 1 AS score_band,
       count(*) AS request_count, avg(score) AS mean_score, avg(churned::INTEGER) AS churn_rate,
       mean_score - churn_rate AS overestimate
FROM (SELECT DISTINCT request_id, model_version, score, churned FROM served_scores)
WHERE score BETWEEN 0 AND 1 AND churned IS NOT NULL
GROUP BY model_version, score_band
