-- Corner-case results per model and scenario, plus an overall row per model.
WITH cr AS (
  SELECT model_name, case_id, suite, scenario_id, coalesce(passed, false) AS passed, confidence, handling_time
  FROM outcomes QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY run_at DESC) = 1
),
cc AS (SELECT * FROM cr WHERE suite = 'corner_case')
SELECT model_name, scenario_id, count(*) AS cases, count(*) FILTER (WHERE passed) / count(*) AS pass_rate, avg(confidence) AS mean_confidence, avg(handling_time) AS mean_handling_time
FROM cc GROUP BY model_name, scenario_id
UNION ALL
SELECT model_name, NULL, count(*), count(*) FILTER (WHERE passed) / count(*), avg(confidence), avg(handling_time) FROM cc GROUP BY model_name
