-- East, north, up metres of each event about the fixed origin, through WGS84 earth-centred coordinates.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
k AS (SELECT 6378137.0 AS a, (1 / 298.257223563) * (2 - 1 / 298.257223563) AS e2, radians(47.3120) AS p0, radians(8.4410) AS l0),
o AS (SELECT *, a / sqrt(1 - e2 * sin(p0) ^ 2) AS n0 FROM k),
o2 AS (SELECT *, n0 * cos(p0) * cos(l0) AS x0, n0 * cos(p0) * sin(l0) AS y0, n0 * (1 - e2) * sin(p0) AS z0 FROM o),
pt AS (
  SELECT event_id, location.latitude AS lat, location.longitude AS lon, coalesce(location.altitude, 0.0) AS h FROM e
),
c AS (
  SELECT pt.*, o2.*, a / sqrt(1 - e2 * sin(radians(lat)) ^ 2) AS n FROM pt, o2
),
d AS (
  SELECT event_id, lat, lon, p0, l0,
    (n + h) * cos(radians(lat)) * cos(radians(lon)) - x0 AS dx,
    (n + h) * cos(radians(lat)) * sin(radians(lon)) - y0 AS dy,
    (n * (1 - e2) + h) * sin(radians(lat)) - z0 AS dz
  FROM c
),
ok AS (SELECT *, lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS v FROM d)
SELECT event_id,
  CASE WHEN v THEN -sin(l0) * dx + cos(l0) * dy END AS east,
  CASE WHEN v THEN -sin(p0) * cos(l0) * dx - sin(p0) * sin(l0) * dy + cos(p0) * dz END AS north,
  CASE WHEN v THEN cos(p0) * cos(l0) * dx + cos(p0) * sin(l0) * dy + sin(p0) * dz END AS up
FROM ok
