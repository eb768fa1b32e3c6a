-- Per-worker training metrics averaged per run, epoch and phase; resent rows count once.
WITH d AS (SELECT DISTINCT * FROM worker_metrics)
SELECT run_id, epoch, phase, any_value(model_name) AS model_name, CAST(count(DISTINCT worker) AS BIGINT) AS workers,
       avg(loss) AS loss, avg(auc) AS auc, sum(loss * examples) / sum(examples) AS pooled_loss,
       CAST(sum(examples) AS BIGINT) AS examples
FROM d GROUP BY run_id, epoch, phase
