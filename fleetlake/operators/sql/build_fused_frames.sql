-- Camera readings whose lidar, radar, GPS, IMU and frame were all taken within 50 ms and work.
WITH cam AS (SELECT * FROM sensor_samples WHERE sensor = 'camera_front_long'),
fr AS (SELECT DISTINCT ON (seq) seq, vehicle_id, timestamp_ms, vehicle_speed_kmh FROM frames ORDER BY seq),
others AS (
  SELECT sensor, sample_id AS id, vehicle_id, timestamp_ms, gps_rtk.lat AS lat, gps_rtk.lon AS lon, CAST(NULL AS DOUBLE) AS speed,
    CASE sensor WHEN 'gps_rtk' THEN coalesce(gps_rtk.fix > 0, false) WHEN 'imu' THEN imu_data IS NOT NULL ELSE coalesce(octet_length(payload) > 0, false) END AS works
  FROM sensor_samples WHERE sensor <> 'camera_front_long'
  UNION ALL
  SELECT 'frame', seq, vehicle_id, timestamp_ms, NULL, NULL, CASE WHEN isnan(vehicle_speed_kmh) THEN NULL ELSE vehicle_speed_kmh END, true FROM fr
),
near AS (
  SELECT c.sample_id, o.* EXCLUDE (vehicle_id, timestamp_ms)
  FROM cam c JOIN others o ON o.vehicle_id = c.vehicle_id AND abs(o.timestamp_ms - c.timestamp_ms) <= 50
  QUALIFY row_number() OVER (PARTITION BY c.sample_id, o.sensor ORDER BY abs(o.timestamp_ms - c.timestamp_ms), o.timestamp_ms, o.id) = 1
)
SELECT c.sample_id, c.vehicle_id, c.timestamp_ms,
  max(id) FILTER (WHERE n.sensor = 'frame') AS seq,
  max(id) FILTER (WHERE n.sensor = 'lidar_front') AS lidar_sample_id, max(id) FILTER (WHERE n.sensor = 'radar_front') AS radar_sample_id,
  max(id) FILTER (WHERE n.sensor = 'gps_rtk') AS gps_sample_id, max(id) FILTER (WHERE n.sensor = 'imu') AS imu_sample_id,
  max(lat) FILTER (WHERE n.sensor = 'gps_rtk') AS latitude, max(lon) FILTER (WHERE n.sensor = 'gps_rtk') AS longitude,
  max(speed) FILTER (WHERE n.sensor = 'frame') AS vehicle_speed_kmh
FROM cam c JOIN near n USING (sample_id)
WHERE octet_length(c.payload) > 0
GROUP BY c.sample_id, c.vehicle_id, c.timestamp_ms
HAVING count(*) = 5 AND bool_and(works)
