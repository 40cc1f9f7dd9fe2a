-- First health alert that holds after each event, from lifetime counts.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
et AS (
  SELECT *,
    CASE WHEN regexp_matches(trigger_time_utc, '^\d{4}-\d{2}-\d{2}T') THEN try_cast(trigger_time_utc AS TIMESTAMPTZ)
         WHEN regexp_matches(trigger_time_utc, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN try_cast(trigger_time_utc || '+00:00' AS TIMESTAMPTZ)
    END AS ts
  FROM e
),
x AS (
  SELECT event_id, vehicle_id, trigger_type, epoch_ms(ts) AS ms,
    CAST(coalesce(contains(trigger_details.rule_hit, 'AEB') OR contains(trigger_details.rule_hit, 'EMERGENCY_BRAKE'), false) AS BIGINT) AS aeb,
    CAST(coalesce(trigger_details.perception_max_confidence, 0.5) > 0.7 AS BIGINT) AS hi,
    CAST(coalesce(trigger_details.perception_max_confidence, 0.5) < 0.4 AS BIGINT) AS lo,
    CAST(coalesce(len(list_filter(scenario_tags, lambda t: t IN ('construction_zone', 'low_visibility', 'human_takeover', 'obstacle_avoidance'))), 0) AS BIGINT) AS risk
  FROM et WHERE ts IS NOT NULL
),
r AS (
  SELECT event_id, vehicle_id, aeb AS is_aeb,
    count(*) OVER w AS n, sum(aeb) OVER w AS a, sum(CAST(trigger_type IN ('RULE_BASED', 'rule_based') AS BIGINT)) OVER w AS r
  FROM x WINDOW w AS (PARTITION BY vehicle_id ORDER BY ms, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
s AS (SELECT *, CAST(greatest(0, 100 - 5 * a - 2 * r) AS INTEGER) AS score FROM r),
k AS (
  SELECT event_id, vehicle_id,
    CASE WHEN is_aeb = 1 AND a >= 3 THEN 'AEB_FREQUENT' WHEN n >= 5 THEN 'HIGH_FREQUENCY_TRIGGERS' WHEN score < 60 THEN 'LOW_HEALTH_SCORE' END AS alert_type,
    score
  FROM s
)
SELECT event_id, vehicle_id, alert_type, CASE WHEN alert_type = 'AEB_FREQUENT' THEN 'high' ELSE 'medium' END AS severity, score
FROM k WHERE alert_type IS NOT NULL
