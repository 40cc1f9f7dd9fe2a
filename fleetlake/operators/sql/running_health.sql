-- Health after each event from lifetime counts in (time, event_id) order.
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
  SELECT event_id, vehicle_id,
    count(*) OVER w AS events_so_far,
    CAST(sum(aeb) OVER w AS BIGINT) AS aeb_so_far,
    CAST(sum(CAST(trigger_type IN ('RULE_BASED', 'rule_based') AS BIGINT)) OVER w AS BIGINT) AS rule_so_far
  FROM x WINDOW w AS (PARTITION BY vehicle_id ORDER BY ms, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, CAST(greatest(0, 100 - 5 * aeb_so_far - 2 * rule_so_far) AS INTEGER) AS score,
  CASE WHEN aeb_so_far = 0 THEN 'normal' WHEN aeb_so_far < 5 THEN 'warning' ELSE 'critical' END AS status
FROM r
