-- Regression suite report per model over each case's latest run.
WITH cr AS (
  SELECT model_name, case_id, suite, scenario_id, coalesce(passed, false) AS passed, confidence, handling_time
  FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY run_at DESC) = 1
)
SELECT model_name, count(*) AS total, count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed,
  count(*) FILTER (WHERE passed) / count(*) AS pass_rate, coalesce(list_sort(list(case_id) FILTER (WHERE NOT passed)), []) AS failed_cases
FROM cr WHERE suite = 'regression' GROUP BY model_name
