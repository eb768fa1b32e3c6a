-- Exact ROC AUC per run by comparing every positive with every negative (ties half).
WITH s AS (
  SELECT run_id, score, CASE WHEN label > 0 THEN 1 ELSE 0 END AS y FROM ctr_scores WHERE score IS NOT NULL
), c AS (
  SELECT run_id, count(*) AS n, sum(y) AS p, sum(1 - y) AS q FROM s GROUP BY run_id
), u AS (
  SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.y = 1 AND b.y = 0
  GROUP BY a.run_id
)
SELECT c.run_id, CAST(c.n AS BIGINT) AS n,
       CASE WHEN c.p > 0 AND c.q > 0 THEN u.u / (c.p * c.q) END AS auc
FROM c LEFT JOIN u ON u.run_id = c.run_id
