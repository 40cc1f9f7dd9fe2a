-- One blob row per manifest entry of each event's latest version.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
u AS (SELECT event_id, vehicle_id, unnest(range(len(file_manifest))) AS i, file_manifest FROM e WHERE file_manifest IS NOT NULL),
m AS (SELECT event_id, vehicle_id, i, file_manifest[i + 1] AS entry, regexp_replace(file_manifest[i + 1].s3_path, '^s3://', '') AS bare FROM u)
SELECT event_id, CAST(i AS INTEGER) AS entry_index, vehicle_id, entry.file_name AS file_name, entry.type AS type, entry.size_bytes AS size_bytes,
  CASE WHEN strpos(bare, '/') > 0 THEN split_part(bare, '/', 1) ELSE bare END AS bucket,
  CASE WHEN strpos(bare, '/') > 0 THEN substr(bare, strpos(bare, '/') + 1) ELSE '' END AS object_key,
  CASE WHEN entry.size_bytes < 102400 THEN 'mqtt' WHEN entry.size_bytes < 524288000 THEN 'http2' WHEN entry.size_bytes IS NOT NULL THEN 'quic' END AS size_class
FROM m
