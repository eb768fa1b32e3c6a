-- Mean clipped binary cross-entropy per run.
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       avg(-(CASE WHEN label > 0 THEN 1 ELSE 0 END * ln(least(greatest(score, 1e-7), 1 - 1e-7))
             + (1 - CASE WHEN label > 0 THEN 1 ELSE 0 END) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS logloss
FROM ctr_scores WHERE score IS NOT NULL GROUP BY run_id
