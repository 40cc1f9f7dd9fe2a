-- One-row fleet dashboard: vehicles, frames, events, alerts and windows.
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
tr AS (
  SELECT a.event_id, a.vehicle_id, count(*) AS event_count, CAST(sum(b.aeb) AS BIGINT) AS aeb_count,
    CAST(sum(b.hi) AS BIGINT) AS high_conf_count, CAST(sum(b.lo) AS BIGINT) AS low_conf_count, CAST(sum(b.risk) AS BIGINT) AS risk_tag_count
  FROM x a JOIN x b ON a.vehicle_id = b.vehicle_id AND b.ms >= a.ms - 60000
    AND (b.ms < a.ms OR (b.ms = a.ms AND b.event_id <= a.event_id))
  GROUP BY a.event_id, a.vehicle_id
)
SELECT (SELECT count(DISTINCT vehicle_id) FROM frames) AS vehicles, (SELECT count(DISTINCT seq) FROM frames) AS frames,
  (SELECT count(DISTINCT event_id) FROM trigger_events) AS events,
  (SELECT count(*) FILTER (WHERE aeb_count >= 3) + count(*) FILTER (WHERE risk_tag_count >= 5) FROM tr) AS alerts,
  (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, floor(timestamp_ms / 60000) FROM frames)) AS windows
