-- Distinct frames' signals with their UTC date.
WITH fd AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1)
SELECT vehicle_id, seq, timestamp_ms, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS frame_date, vehicle_speed_kmh, longitudinal_accel_mps2,
  lateral_accel_mps2, brake_pedal_pos_pct, steering_angle_deg, steering_angle_velocity_deg_s, throttle_pos_pct FROM fd
