-- Statistics per complete group of 100 consecutive distinct frames of a vehicle.
WITH fd AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, seq) - 1 AS rn FROM fd),
g AS (
  SELECT vehicle_id, CAST(floor(rn / 100) AS BIGINT) AS group_index, count(*) AS cnt,
    arg_min(seq, rn) AS first_seq, arg_min(timestamp_ms, rn) AS first_ts, arg_max(timestamp_ms, rn) AS last_ts,
    avg(coalesce(CASE WHEN isnan(vehicle_speed_kmh) THEN NULL ELSE vehicle_speed_kmh END, 0)) AS mean_speed,
    greatest(coalesce(max(CASE WHEN isnan(brake_pedal_pos_pct) THEN NULL ELSE brake_pedal_pos_pct END), 0), 0) AS max_brake,
    count(*) FILTER (WHERE longitudinal_accel_mps2 < -4 AND NOT isnan(longitudinal_accel_mps2) AND vehicle_speed_kmh > 10 AND NOT isnan(vehicle_speed_kmh)) AS hard_brake_count
  FROM n GROUP BY ALL
)
SELECT vehicle_id, group_index, first_seq, first_ts, last_ts, mean_speed, max_brake, hard_brake_count FROM g WHERE cnt = 100
