-- Frames within ten seconds before to twenty after each timed event of the same vehicle.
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
fr AS (SELECT DISTINCT vehicle_id, seq, timestamp_ms FROM frames)
SELECT x.event_id, fr.seq, x.vehicle_id, fr.timestamp_ms - x.ms AS offset_ms
FROM x JOIN fr ON fr.vehicle_id = x.vehicle_id AND fr.timestamp_ms BETWEEN x.ms - 10000 AND x.ms + 20000
