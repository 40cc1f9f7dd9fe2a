-- Scenarios that other models failed, and whether the candidate passes them now.
WITH runs AS (SELECT DISTINCT ON (case_id, run_at) * FROM outcomes ORDER BY case_id, run_at),
failed AS (
  SELECT scenario_id, count(*) AS failed_runs, list_sort(list(DISTINCT model_name)) AS failed_models, CAST(max(run_at) AS TIMESTAMP) AS last_failed_at
  FROM runs WHERE model_name <> 'det-l-v5-rc1' AND passed IS DISTINCT FROM true GROUP BY scenario_id
),
own AS (
  SELECT scenario_id, coalesce(passed, false) AS passed FROM runs WHERE model_name = 'det-l-v5-rc1'
  QUALIFY row_number() OVER (PARTITION BY scenario_id, case_id ORDER BY run_at DESC) = 1
),
judged AS (SELECT scenario_id, bool_and(passed) AS all_passed FROM own GROUP BY scenario_id)
SELECT f.*, CASE WHEN all_passed IS NULL THEN 'not_rerun' WHEN all_passed THEN 'fixed' ELSE 'still_failing' END AS status
FROM failed f LEFT JOIN judged USING (scenario_id)
