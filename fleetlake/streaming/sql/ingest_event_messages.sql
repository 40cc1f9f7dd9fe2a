-- Good metadata messages, redeliveries once, as flat event rows.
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
)
SELECT partition, "offset", event_id, vehicle_id, trigger_type, trigger_time, latitude, longitude, scenario_tags, rule_hit, message_time FROM ev
