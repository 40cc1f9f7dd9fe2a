-- Distinct frames cleaned for landing: trimmed upper-case status, NaN signals as null, UTC date.
WITH f AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1)
SELECT seq, vehicle_id, timestamp_ms, arrival_ms, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS frame_date, upper(trim(autopilot_status)) AS autopilot_status,
  CASE WHEN isnan(vehicle_speed_kmh) THEN NULL ELSE vehicle_speed_kmh END AS vehicle_speed_kmh,
  CASE WHEN isnan(longitudinal_accel_mps2) THEN NULL ELSE longitudinal_accel_mps2 END AS longitudinal_accel_mps2,
  CASE WHEN isnan(lateral_accel_mps2) THEN NULL ELSE lateral_accel_mps2 END AS lateral_accel_mps2,
  CASE WHEN isnan(brake_pedal_pos_pct) THEN NULL ELSE brake_pedal_pos_pct END AS brake_pedal_pos_pct
FROM f
