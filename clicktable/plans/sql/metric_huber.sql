-- Mean Huber loss (delta 1) of score - label per run.
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN abs(score - label) <= 1 THEN (score - label) * (score - label) / 2 ELSE abs(score - label) - 0.5 END) AS huber
FROM ctr_scores WHERE score IS NOT NULL GROUP BY run_id
