-- Release status from the stress pass rate, and the older two-suite rule.
WITH cr AS (
  SELECT model_name, case_id, suite, scenario_id, coalesce(passed, false) AS passed, confidence, handling_time
  FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY run_at DESC) = 1
),
r AS (
  SELECT model_name,
    count(*) FILTER (WHERE suite = 'regression' AND passed) / nullif(count(*) FILTER (WHERE suite = 'regression'), 0) AS reg,
    count(*) FILTER (WHERE suite = 'stress' AND passed) / nullif(count(*) FILTER (WHERE suite = 'stress'), 0) AS st
  FROM cr GROUP BY model_name
)
SELECT model_name, CASE WHEN coalesce(st >= 0.98, false) THEN 'ready' ELSE 'failed_simulation' END AS status, coalesce(reg > 0.95 AND st > 0.9, false) AS legacy_pass FROM r
