-- Dataset size per split and hard cases in test, after rebalancing.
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
x_unused AS (
  SELECT event_id, vehicle_id, trigger_type, epoch_ms(ts) AS ms,
    CAST(coalesce(contains(trigger_details.rule_hit, 'AEB') OR contains(trigger_details.rule_hit, 'EMERGENCY_BRAKE'), false) AS BIGINT) AS aeb,
    CAST(coalesce(trigger_details.perception_max_confidence, 0.5) > 0.7 AS BIGINT) AS hi,
    CAST(coalesce(trigger_details.perception_max_confidence, 0.5) < 0.4 AS BIGINT) AS lo,
    CAST(coalesce(len(list_filter(scenario_tags, lambda t: t IN ('construction_zone', 'low_visibility', 'human_takeover', 'obstacle_avoidance'))), 0) AS BIGINT) AS risk
  FROM et WHERE ts IS NOT NULL
),
att AS (
  SELECT a.event_id FROM annotations a WHERE a.event_id IN (SELECT event_id FROM trigger_events) GROUP BY a.event_id
),
it AS (
  SELECT att.event_id, et.ts, row_number() OVER (ORDER BY et.ts NULLS LAST, att.event_id) - 1 AS pos, count(*) OVER () AS n
  FROM att LEFT JOIN et USING (event_id)
),
sp AS (
  SELECT event_id, pos, CASE WHEN pos < floor(0.7 * n) THEN 'train' WHEN pos < floor(0.85 * n) THEN 'validation' ELSE 'test' END AS split FROM it
),
hard AS (
  SELECT DISTINCT event_id FROM e WHERE coalesce(trigger_details.perception_max_confidence, 1.0) < 0.4 OR coalesce(trigger_details.uncertainty_entropy, 0.0) > 0.8
),
hl AS (
  SELECT sp.event_id, row_number() OVER (ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END, pos) - 1 AS hpos, count(*) OVER () AS h
  FROM sp JOIN hard USING (event_id) WHERE split <> 'test'
),
rb AS (
  SELECT sp.event_id, CASE WHEN hl.hpos < floor(hl.h / 2) THEN 'test' ELSE split END AS split, coalesce(hl.hpos < floor(hl.h / 2), false) AS moved,
    hard.event_id IS NOT NULL AS is_hard
  FROM sp LEFT JOIN hl USING (event_id) LEFT JOIN hard USING (event_id)
)
SELECT count(*) AS total, count(*) FILTER (WHERE split = 'train') AS train, count(*) FILTER (WHERE split = 'validation') AS validation,
  count(*) FILTER (WHERE split = 'test') AS test, count(*) FILTER (WHERE split = 'test' AND is_hard) AS hard_in_test FROM rb
