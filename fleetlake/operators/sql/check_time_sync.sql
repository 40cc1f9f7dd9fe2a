-- Spread of each camera reading's sensor group (nearest reading per sensor within 500 ms) and what is missing.
WITH cam AS (SELECT sample_id, vehicle_id, timestamp_ms FROM sensor_samples WHERE sensor = 'camera_front_long'),
oth AS (SELECT sample_id, vehicle_id, sensor, timestamp_ms FROM sensor_samples WHERE sensor <> 'camera_front_long'),
near AS (
  SELECT c.sample_id, o.sensor, o.timestamp_ms AS ots
  FROM cam c JOIN oth o ON o.vehicle_id = c.vehicle_id AND abs(o.timestamp_ms - c.timestamp_ms) <= 500
  QUALIFY row_number() OVER (PARTITION BY c.sample_id, o.sensor ORDER BY abs(o.timestamp_ms - c.timestamp_ms), o.timestamp_ms, o.sample_id) = 1
),
g AS (
  SELECT c.sample_id, c.vehicle_id, greatest(c.timestamp_ms, coalesce(max(ots), c.timestamp_ms)) - least(c.timestamp_ms, coalesce(min(ots), c.timestamp_ms)) AS spread_ms,
    list_filter([CASE WHEN count(*) FILTER (WHERE sensor = 'lidar_front') = 0 THEN 'lidar_front' END,
                 CASE WHEN count(*) FILTER (WHERE sensor = 'radar_front') = 0 THEN 'radar_front' END,
                 CASE WHEN count(*) FILTER (WHERE sensor = 'gps_rtk') = 0 THEN 'gps_rtk' END,
                 CASE WHEN count(*) FILTER (WHERE sensor = 'imu') = 0 THEN 'imu' END], lambda s: s IS NOT NULL) AS missing
  FROM cam c LEFT JOIN near n USING (sample_id) GROUP BY c.sample_id, c.vehicle_id, c.timestamp_ms
)
SELECT sample_id, vehicle_id, spread_ms, spread_ms <= 50 AND len(missing) = 0 AS in_sync, missing FROM g
