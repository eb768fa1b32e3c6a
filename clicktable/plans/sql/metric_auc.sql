-- ROC AUC per run by trapezoids over 200 fixed thresholds.
WITH s AS (
  SELECT run_id, score, CASE WHEN label > 0 THEN 1 ELSE 0 END AS y FROM ctr_scores WHERE score IS NOT NULL
), t AS (
  SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS th FROM range(200) r(i)
), c AS (
  SELECT run_id, count(*) AS n, sum(y) AS p, sum(1 - y) AS q FROM s GROUP BY run_id
), r AS (
  SELECT s.run_id, t.i, sum(CASE WHEN s.score > t.th AND s.y = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN s.score > t.th AND s.y = 0 THEN 1 ELSE 0 END) AS fp
  FROM s CROSS JOIN t GROUP BY s.run_id, t.i
), rates AS (
  SELECT r.run_id, r.i, r.tp / c.p AS tpr, r.fp / c.q AS fpr FROM r JOIN c ON c.run_id = r.run_id WHERE c.p > 0 AND c.q > 0
), steps AS (
  SELECT run_id, (fpr - lead(fpr) OVER w) * (tpr + lead(tpr) OVER w) / 2 AS area
  FROM rates WINDOW w AS (PARTITION BY run_id ORDER BY i)
)
SELECT c.run_id, CAST(c.n AS BIGINT) AS n, a.auc
FROM c LEFT JOIN (SELECT run_id, sum(area) AS auc FROM steps GROUP BY run_id) a ON a.run_id = c.run_id
