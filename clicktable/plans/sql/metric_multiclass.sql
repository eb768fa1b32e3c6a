-- Accuracy and categorical cross-entropy of each digit run.
WITH j AS (
  SELECT s.run_id, s.probs, i.label FROM digit_scores s JOIN digit_images i ON i.image_id = s.image_id
)
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN list_position(probs, list_max(probs)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(least(greatest(probs[label + 1] / list_sum(probs), 1e-7), 1 - 1e-7))) AS loss
FROM j GROUP BY run_id
