-- Scored rows, missing scores, positives, exact AUC and log loss per run and split.
WITH s AS (
  SELECT run_id, split, score, CASE WHEN label > 0 THEN 1 ELSE 0 END AS y FROM ctr_scores
), c AS (
  SELECT run_id, split, count(score) AS n, count(*) - count(score) AS missing,
         sum(CASE WHEN score IS NOT NULL THEN y ELSE 0 END) AS positives,
         sum(CASE WHEN score IS NOT NULL THEN 1 - y ELSE 0 END) AS negatives,
         avg(CASE WHEN score IS NOT NULL THEN -(y * ln(least(greatest(score, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7))) END) AS logloss
  FROM s GROUP BY run_id, split
), u AS (
  SELECT a.run_id, a.split, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.split = b.split AND a.y = 1 AND b.y = 0
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL
  GROUP BY a.run_id, a.split
)
SELECT c.run_id, c.split, CAST(c.n AS BIGINT) AS n, CAST(c.missing AS BIGINT) AS missing,
       CAST(c.positives AS BIGINT) AS positives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN u.u / (c.positives * c.negatives) END AS auc,
       c.logloss
FROM c LEFT JOIN u ON u.run_id = c.run_id AND u.split = c.split
