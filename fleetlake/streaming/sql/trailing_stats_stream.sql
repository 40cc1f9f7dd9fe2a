-- Trailing-minute event stats over the newest message version of each event.
WITH m AS (
  SELECT DISTINCT ON (partition, "offset") * FROM event_messages WHERE topic = 'fleet.metadata' ORDER BY partition, "offset"
),
j AS (SELECT *, try_cast(value AS JSON) AS js FROM m),
ok AS (
  SELECT * FROM j
  WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'
    AND coalesce(trim(json_extract_string(js, '$.event_id')), '') <> ''
    AND coalesce(trim(json_extract_string(js, '$.vehicle_id')), '') <> ''
),
ev AS (
  SELECT partition, "offset", timestamp_ms, json_extract_string(js, '$.event_id') AS event_id, trim(json_extract_string(js, '$.vehicle_id')) AS vehicle_id,
    json_extract_string(js, '$.trigger_type') AS trigger_type,
    CASE WHEN regexp_matches(json_extract_string(js, '$.trigger_time_utc'), '^\d{4}-\d{2}-\d{2}T') THEN try_cast(json_extract_string(js, '$.trigger_time_utc') AS TIMESTAMPTZ)
         WHEN regexp_matches(json_extract_string(js, '$.trigger_time_utc'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN try_cast(json_extract_string(js, '$.trigger_time_utc') || '+00:00' AS TIMESTAMPTZ) END AS trigger_time,
    CAST(json_extract(js, '$.location.latitude') AS DOUBLE) AS latitude, CAST(json_extract(js, '$.location.longitude') AS DOUBLE) AS longitude,
    CAST(json_extract(js, '$.scenario_tags') AS VARCHAR[]) AS scenario_tags, json_extract_string(js, '$.trigger_details.rule_hit') AS rule_hit,
    CAST(json_extract(js, '$.trigger_details.perception_max_confidence') AS DOUBLE) AS conf,
    make_timestamp(timestamp_ms * 1000) AS message_time
  FROM ok
),
lv AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY timestamp_ms DESC, partition DESC, "offset" DESC) = 1),
x AS (
  SELECT event_id, vehicle_id, epoch_ms(trigger_time) AS ms,
    CAST(coalesce(contains(rule_hit, 'AEB') OR contains(rule_hit, 'EMERGENCY_BRAKE'), false) AS BIGINT) AS aeb,
    CAST(coalesce(conf, 0.5) > 0.7 AS BIGINT) AS hi, CAST(coalesce(conf, 0.5) < 0.4 AS BIGINT) AS lo,
    CAST(coalesce(len(list_filter(scenario_tags, lambda t: t IN ('construction_zone', 'low_visibility', 'human_takeover', 'obstacle_avoidance'))), 0) AS BIGINT) AS risk
  FROM lv WHERE trigger_time IS NOT NULL
)
SELECT a.event_id, a.vehicle_id, count(*) AS event_count, CAST(sum(b.aeb) AS BIGINT) AS aeb_count, CAST(sum(b.hi) AS BIGINT) AS high_conf_count,
  CAST(sum(b.lo) AS BIGINT) AS low_conf_count, CAST(sum(b.risk) AS BIGINT) AS risk_tag_count
FROM x a JOIN x b ON a.vehicle_id = b.vehicle_id AND b.ms >= a.ms - 60000 AND (b.ms < a.ms OR (b.ms = a.ms AND b.event_id <= a.event_id))
GROUP BY a.event_id, a.vehicle_id
