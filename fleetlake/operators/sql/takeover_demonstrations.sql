-- GPS fixes in the 20 s after each takeover, with the controls of the nearest frame within 50 ms.
WITH fr AS (SELECT DISTINCT ON (seq) * FROM frames ORDER BY seq),
fixes AS (
  SELECT sample_id, vehicle_id, timestamp_ms, gps_rtk.lat AS lat, gps_rtk.lon AS lon FROM sensor_samples
  WHERE sensor = 'gps_rtk' AND gps_rtk.fix > 0 AND gps_rtk.lat IS NOT NULL AND gps_rtk.lon IS NOT NULL
),
near AS (
  SELECT x.sample_id, f.* FROM fixes x JOIN fr f ON f.vehicle_id = x.vehicle_id AND abs(f.timestamp_ms - x.timestamp_ms) <= 50
  QUALIFY row_number() OVER (PARTITION BY x.sample_id ORDER BY abs(f.timestamp_ms - x.timestamp_ms), f.timestamp_ms, f.seq) = 1
)
SELECT t.seq AS takeover_seq, x.sample_id, x.vehicle_id, x.timestamp_ms - t.timestamp_ms AS offset_ms, x.lat AS latitude, x.lon AS longitude,
  CASE WHEN isnan(n.vehicle_speed_kmh) THEN NULL ELSE n.vehicle_speed_kmh END AS vehicle_speed_kmh,
  CASE WHEN isnan(n.steering_angle_deg) THEN NULL ELSE n.steering_angle_deg END AS steering_angle_deg,
  CASE WHEN isnan(n.brake_pedal_pos_pct) THEN NULL ELSE n.brake_pedal_pos_pct END AS brake_pedal_pos_pct,
  CASE WHEN isnan(n.throttle_pos_pct) THEN NULL ELSE n.throttle_pos_pct END AS throttle_pos_pct
FROM fr t JOIN fixes x ON x.vehicle_id = t.vehicle_id AND x.timestamp_ms BETWEEN t.timestamp_ms AND t.timestamp_ms + 20000
LEFT JOIN near n ON n.sample_id = x.sample_id
WHERE t.takeover_request
