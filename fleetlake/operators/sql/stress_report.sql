-- Stress suite pass rate per model against the 98% threshold.
WITH cr AS (
  SELECT model_name, case_id, suite, scenario_id, coalesce(passed, false) AS passed, confidence, handling_time
  FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY run_at DESC) = 1
)
SELECT model_name, count(*) AS total, count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE passed) / count(*) AS pass_rate,
  count(*) FILTER (WHERE passed) / count(*) >= 0.98 AS meets_threshold
FROM cr WHERE suite = 'stress' GROUP BY model_name
