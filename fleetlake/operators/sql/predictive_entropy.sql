-- Normalised entropy of the column means of each repeated-prediction matrix.
WITH m AS (
  SELECT event_id, model_name, predictions, len(predictions[1]) AS c,
    list_transform(range(1, coalesce(len(predictions[1]), 0) + 1), lambda j: list_sum(list_transform(predictions, lambda r: coalesce(r[j], 0.0))) / len(predictions)) AS p
  FROM mc_predictions
)
SELECT event_id, model_name,
  CASE WHEN predictions IS NOT NULL AND len(predictions) > 0 AND c >= 2 THEN -list_sum(list_transform(p, lambda q: q * ln(q + 1e-10))) / ln(c) END AS entropy
FROM m
