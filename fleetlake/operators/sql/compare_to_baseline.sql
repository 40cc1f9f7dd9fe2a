-- Percent change of each model's final training metrics and suite pass rates against det-l-v3.
WITH fin AS (SELECT model_name, arg_max(mAP, step) AS map, arg_max(recall, step) AS recall, arg_max(precision, step) AS precision, arg_max(f1, step) AS f1 FROM training_log GROUP BY model_name),
cr AS (SELECT model_name, suite, coalesce(passed, false) AS passed FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY run_at DESC) = 1),
rates AS (
  SELECT model_name,
    count(*) FILTER (WHERE suite = 'stress' AND passed) / nullif(count(*) FILTER (WHERE suite = 'stress'), 0) AS stress_pass_rate,
    count(*) FILTER (WHERE suite = 'corner_case' AND passed) / nullif(count(*) FILTER (WHERE suite = 'corner_case'), 0) AS corner_case_pass_rate
  FROM cr GROUP BY model_name
),
models AS (SELECT model_name FROM training_log UNION SELECT model_name FROM outcomes),
wide AS (SELECT * FROM models LEFT JOIN fin USING (model_name) LEFT JOIN rates USING (model_name)),
long AS (UNPIVOT wide ON map, recall, precision, f1, stress_pass_rate, corner_case_pass_rate INTO NAME metric VALUE value),
grid AS (SELECT model_name, unnest(['map', 'recall', 'precision', 'f1', 'stress_pass_rate', 'corner_case_pass_rate']) AS metric FROM models),
allm AS (SELECT grid.model_name, grid.metric, long.value FROM grid LEFT JOIN long USING (model_name, metric)),
base AS (SELECT metric, value AS baseline_value FROM allm WHERE model_name = 'det-l-v3')
SELECT f.model_name, f.metric, f.value AS current, b.baseline_value,
  CASE WHEN b.baseline_value <> 0 THEN (f.value - b.baseline_value) / b.baseline_value * 100 END AS change_pct
FROM allm f LEFT JOIN base b USING (metric) WHERE f.model_name <> 'det-l-v3'
