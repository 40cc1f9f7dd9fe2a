-- Event stats per vehicle over [s, s + 60 s) windows for every s on the 10 s grid.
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
slots AS (SELECT *, unnest(range(CAST(floor(ms / 10000) AS BIGINT) - 5, CAST(floor(ms / 10000) AS BIGINT) + 1)) AS s FROM x)
SELECT vehicle_id, make_timestamp(s * 10000000) AS window_start, make_timestamp((s * 10000 + 60000) * 1000) AS window_end,
  count(*) AS event_count, CAST(sum(aeb) AS BIGINT) AS aeb_count, CAST(sum(hi) AS BIGINT) AS high_conf_count,
  CAST(sum(lo) AS BIGINT) AS low_conf_count, CAST(sum(risk) AS BIGINT) AS risk_tag_count
FROM slots GROUP BY vehicle_id, s
