-- Failing validation rules per event, in rule order.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
v AS (
  SELECT event_id, list_filter([
    CASE WHEN coalesce(len(list_filter(map_values(sensor_status), lambda s: NOT coalesce(s IN ('OK', 'FIXED', 'WARNING'), false))) > 0, false) THEN 'sensor_health' END,
    CASE WHEN event_id IS NULL OR vehicle_id IS NULL OR trigger_type IS NULL OR location IS NULL OR file_manifest IS NULL THEN 'completeness' END,
    CASE WHEN NOT (coalesce(location.latitude, 0) BETWEEN -90 AND 90 AND coalesce(location.longitude, 0) BETWEEN -180 AND 180) THEN 'gps' END
  ], lambda r: r IS NOT NULL) AS errors
  FROM e
)
SELECT event_id, len(errors) = 0 AS is_valid, errors FROM v
