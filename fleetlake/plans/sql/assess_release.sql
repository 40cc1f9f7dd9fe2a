-- Best checkpoint, suite pass rates and release status per model.
WITH pe AS (SELECT model_name, epoch, arg_max(mAP, step) AS map FROM training_log GROUP BY ALL),
iv AS (SELECT *, greatest(1, floor(count(*) OVER (PARTITION BY model_name) / 5)) AS interval FROM pe),
ck AS (SELECT * FROM iv WHERE epoch % interval = 0 QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY epoch DESC) <= 5),
best AS (SELECT model_name, CAST(arg_max(epoch, (map, -epoch)) FILTER (WHERE map IS NOT NULL) AS INTEGER) AS best_epoch FROM ck GROUP BY model_name),
cr AS (SELECT model_name, suite, coalesce(passed, false) AS passed FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY run_at DESC) = 1),
r AS (
  SELECT model_name,
    count(*) FILTER (WHERE suite = 'regression' AND passed) / nullif(count(*) FILTER (WHERE suite = 'regression'), 0) AS regression_pass_rate,
    count(*) FILTER (WHERE suite = 'stress' AND passed) / nullif(count(*) FILTER (WHERE suite = 'stress'), 0) AS stress_pass_rate,
    count(*) FILTER (WHERE suite = 'corner_case' AND passed) / nullif(count(*) FILTER (WHERE suite = 'corner_case'), 0) AS corner_case_pass_rate
  FROM cr GROUP BY model_name
),
models AS (SELECT model_name FROM outcomes UNION SELECT model_name FROM training_log)
SELECT model_name, best_epoch, regression_pass_rate, stress_pass_rate, corner_case_pass_rate,
  CASE WHEN coalesce(stress_pass_rate >= 0.98, false) THEN 'ready' ELSE 'failed_simulation' END AS release_status
FROM models LEFT JOIN best USING (model_name) LEFT JOIN r USING (model_name)
