-- Nearest lane-map point within 50 m of each event position.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
p AS (SELECT event_id, location.latitude AS lat, location.longitude AS lon FROM e),
u AS (SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
d AS (
  SELECT u.event_id, m.point_id, m.road_name, m.lane_id,
    2 * 6371008.8 * asin(least(1.0, sqrt(power(sin(radians(m.lat - u.lat) / 2), 2) + cos(radians(u.lat)) * cos(radians(m.lat)) * power(sin(radians(m.lon - u.lon) / 2), 2)))) AS dist
  FROM u JOIN lane_map m ON abs(m.lat - u.lat) < 0.001 AND abs(m.lon - u.lon) < 0.01
),
best AS (SELECT * FROM d WHERE dist <= 50 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dist, point_id) = 1)
SELECT p.event_id, coalesce(best.road_name, 'UNKNOWN') AS road_name, coalesce(best.lane_id, 'UNKNOWN') AS lane_id, best.dist AS distance_m
FROM p LEFT JOIN best USING (event_id)
