-- The ten latest distinct alert-topic messages.
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM event_messages WHERE topic = 'fleet.alert' ORDER BY partition, "offset"),
t AS (SELECT * FROM a ORDER BY timestamp_ms DESC, partition DESC, "offset" DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY timestamp_ms DESC, partition DESC, "offset" DESC) AS INTEGER) AS rank, partition, "offset",
  json_extract_string(try_cast(value AS JSON), '$.event_id') AS event_id, json_extract_string(try_cast(value AS JSON), '$.alert_level') AS alert_level, timestamp_ms
FROM t
