-- CAN export line of each distinct frame: fixed decimals of the exact binary value, empty for null, nan for NaN.
WITH f AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1)
SELECT vehicle_id, seq, concat_ws(',',
  CAST(timestamp_ms AS VARCHAR),
  CASE WHEN vehicle_speed_kmh IS NULL THEN '' WHEN isnan(vehicle_speed_kmh) THEN 'nan' ELSE printf('%.1f', vehicle_speed_kmh) END,
  CASE WHEN longitudinal_accel_mps2 IS NULL THEN '' WHEN isnan(longitudinal_accel_mps2) THEN 'nan' ELSE printf('%.2f', longitudinal_accel_mps2) END,
  CASE WHEN lateral_accel_mps2 IS NULL THEN '' WHEN isnan(lateral_accel_mps2) THEN 'nan' ELSE printf('%.2f', lateral_accel_mps2) END,
  CASE WHEN brake_pedal_pos_pct IS NULL THEN '' WHEN isnan(brake_pedal_pos_pct) THEN 'nan' ELSE printf('%.1f', brake_pedal_pos_pct) END,
  CASE WHEN steering_angle_deg IS NULL THEN '' WHEN isnan(steering_angle_deg) THEN 'nan' ELSE printf('%.1f', steering_angle_deg) END,
  coalesce(autopilot_status, ''),
  CASE WHEN takeover_request IS NULL THEN '' WHEN takeover_request THEN 'True' ELSE 'False' END) AS line
FROM f
