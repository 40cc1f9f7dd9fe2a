-- Nearest reading of every other sensor within 50 ms of each camera reading.
WITH cam AS (SELECT sample_id, vehicle_id, timestamp_ms FROM sensor_samples WHERE sensor = 'camera_front_long'),
oth AS (SELECT sample_id, vehicle_id, sensor, timestamp_ms FROM sensor_samples WHERE sensor <> 'camera_front_long'),
near AS (
  SELECT c.sample_id, o.sensor, o.sample_id AS oid
  FROM cam c JOIN oth o ON o.vehicle_id = c.vehicle_id AND abs(o.timestamp_ms - c.timestamp_ms) <= 50
  QUALIFY row_number() OVER (PARTITION BY c.sample_id, o.sensor ORDER BY abs(o.timestamp_ms - c.timestamp_ms), o.timestamp_ms, o.sample_id) = 1
)
SELECT c.sample_id, c.vehicle_id,
  max(oid) FILTER (WHERE sensor = 'lidar_front') AS lidar_sample_id, max(oid) FILTER (WHERE sensor = 'radar_front') AS radar_sample_id,
  max(oid) FILTER (WHERE sensor = 'gps_rtk') AS gps_sample_id, max(oid) FILTER (WHERE sensor = 'imu') AS imu_sample_id
FROM cam c LEFT JOIN near n USING (sample_id) GROUP BY c.sample_id, c.vehicle_id
