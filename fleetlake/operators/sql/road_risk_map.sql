-- Location fixes and trigger events on the nearest lane within 50 m, per lane of the map.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
p AS (
  SELECT 'event' AS what, event_id AS id, vehicle_id, location.latitude AS lat, location.longitude AS lon,
    coalesce(contains(trigger_details.rule_hit, 'AEB') OR contains(trigger_details.rule_hit, 'EMERGENCY_BRAKE'), false) AS braking
  FROM e
  UNION ALL
  SELECT 'fix', CAST(sample_id AS VARCHAR), vehicle_id, gps_rtk.lat, gps_rtk.lon, false FROM sensor_samples WHERE sensor = 'gps_rtk' AND gps_rtk.fix > 0
),
u AS (SELECT * FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
d AS (
  SELECT u.*, m.point_id, m.road_name, m.lane_id,
    2 * 6371008.8 * asin(least(1.0, sqrt(power(sin(radians(m.lat - u.lat) / 2), 2) + cos(radians(u.lat)) * cos(radians(m.lat)) * power(sin(radians(m.lon - u.lon) / 2), 2)))) AS dist
  FROM u JOIN lane_map m ON m.lat BETWEEN u.lat - 0.001 AND u.lat + 0.001 AND abs(m.lon - u.lon) < 0.01
),
best AS (SELECT * FROM d WHERE dist <= 50 QUALIFY row_number() OVER (PARTITION BY what, id ORDER BY dist, point_id) = 1),
n AS (
  SELECT road_name, lane_id, count(*) FILTER (WHERE what = 'fix') AS fixes, count(DISTINCT vehicle_id) FILTER (WHERE what = 'fix') AS vehicles,
    count(*) FILTER (WHERE what = 'event') AS events, count(*) FILTER (WHERE braking) AS braking_events
  FROM best GROUP BY ALL
)
SELECT road_name, lane_id, coalesce(fixes, 0) AS fixes, coalesce(vehicles, 0) AS vehicles, coalesce(events, 0) AS events, coalesce(braking_events, 0) AS braking_events,
  CASE WHEN fixes > 0 THEN events * 3600 / fixes END AS events_per_hour
FROM (SELECT DISTINCT road_name, lane_id FROM lane_map) LEFT JOIN n USING (road_name, lane_id)
