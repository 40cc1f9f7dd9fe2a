-- Per-vehicle statistics of distinct frames over 60 s epoch-aligned windows.
WITH fd AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1),
tb AS (
  SELECT vehicle_id, CAST(floor(timestamp_ms / 60000) AS BIGINT) AS wi, count(*) AS frame_count, min(timestamp_ms) AS first_ts, max(timestamp_ms) AS last_ts,
    avg(coalesce(CASE WHEN isnan(vehicle_speed_kmh) THEN NULL ELSE vehicle_speed_kmh END, 0)) AS mean_speed,
    avg(coalesce(CASE WHEN isnan(longitudinal_accel_mps2) THEN NULL ELSE longitudinal_accel_mps2 END, 0)) AS mean_long_accel,
    avg(coalesce(CASE WHEN isnan(lateral_accel_mps2) THEN NULL ELSE lateral_accel_mps2 END, 0)) AS mean_lat_accel,
    greatest(coalesce(max(CASE WHEN isnan(brake_pedal_pos_pct) THEN NULL ELSE brake_pedal_pos_pct END), 0), 0) AS max_brake,
    count(*) FILTER (WHERE longitudinal_accel_mps2 < -4 AND NOT isnan(longitudinal_accel_mps2) AND vehicle_speed_kmh > 10 AND NOT isnan(vehicle_speed_kmh)) AS hard_brake_count
  FROM fd GROUP BY ALL
)
SELECT vehicle_id, make_timestamp(wi * 60000000) AS window_start, make_timestamp((wi + 1) * 60000000) AS window_end,
  frame_count, first_ts, last_ts, mean_speed, mean_long_accel, mean_lat_accel, max_brake, hard_brake_count FROM tb
