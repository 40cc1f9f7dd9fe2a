-- Newest version of each event from the landed index and the metadata messages.
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM event_messages WHERE topic = 'fleet.metadata' ORDER BY topic, partition, "offset"
),
j AS (SELECT *, try_cast(value AS JSON) AS js FROM m),
mc AS (
  SELECT json_extract_string(js, '$.event_id') AS event_id, json_extract_string(js, '$.vehicle_id') AS vehicle_id,
    json_extract_string(js, '$.trigger_type') AS trigger_type, json_extract_string(js, '$.trigger_time_utc') AS trigger_time_utc,
    CAST(json_extract(js, '$.scenario_tags') AS VARCHAR[]) AS scenario_tags, json_extract_string(js, '$.trigger_details.rule_hit') AS rule_hit,
    make_timestamp(timestamp_ms * 1000) AS version_time, true AS from_message, partition AS p, "offset" AS o
  FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT' AND length(json_extract_string(js, '$.event_id')) > 0
),
tc AS (
  SELECT event_id, vehicle_id, trigger_type, trigger_time_utc, scenario_tags, trigger_details.rule_hit AS rule_hit,
    CAST(ingested_at AS TIMESTAMP) AS version_time, false AS from_message, -1 AS p, -1 AS o
  FROM trigger_events
),
u AS (SELECT * FROM tc UNION ALL SELECT * FROM mc)
SELECT event_id, vehicle_id, trigger_type, trigger_time_utc, scenario_tags, rule_hit, version_time, from_message FROM u
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY version_time DESC, from_message DESC, p DESC, o DESC) = 1
