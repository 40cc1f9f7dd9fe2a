-- Events of a vehicle whose recordings (10 s before to 20 s after) overlap or touch, as one scene.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
t AS (
  SELECT event_id, vehicle_id, epoch_ms(
    CASE WHEN regexp_matches(trigger_time_utc, '^\d{4}-\d{2}-\d{2}T') THEN try_cast(trigger_time_utc AS TIMESTAMPTZ)
         WHEN regexp_matches(trigger_time_utc, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN try_cast(trigger_time_utc || '+00:00' AS TIMESTAMPTZ)
    END) AS ms
  FROM e
),
b AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY vehicle_id ORDER BY ms, event_id) > 30000, true) AS begins FROM t WHERE ms IS NOT NULL
),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY vehicle_id ORDER BY ms, event_id) AS scene FROM b)
SELECT arg_min(event_id, (ms, event_id)) AS scene_id, vehicle_id,
  make_timestamp((min(ms) - 10000) * 1000) AS scene_start, make_timestamp((max(ms) + 20000) * 1000) AS scene_end,
  count(*) AS event_count, list(event_id ORDER BY ms, event_id) AS event_ids,
  30 * count(*) - (max(ms) - min(ms) + 30000) / 1000.0 AS saved_seconds
FROM s GROUP BY vehicle_id, scene
