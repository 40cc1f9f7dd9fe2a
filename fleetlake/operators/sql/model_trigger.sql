-- Perception anomaly codes per distinct frame.
WITH f AS (
  SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1
),
c AS (
  SELECT vehicle_id, seq, timestamp_ms, arrival_ms,
    CASE WHEN isnan(vehicle_speed_kmh) THEN NULL ELSE vehicle_speed_kmh END AS spd,
    CASE WHEN isnan(longitudinal_accel_mps2) THEN NULL ELSE longitudinal_accel_mps2 END AS lon,
    CASE WHEN isnan(lateral_accel_mps2) THEN NULL ELSE lateral_accel_mps2 END AS lat,
    CASE WHEN isnan(brake_pedal_pos_pct) THEN NULL ELSE brake_pedal_pos_pct END AS brake,
    CASE WHEN isnan(steering_angle_velocity_deg_s) THEN NULL ELSE steering_angle_velocity_deg_s END AS steer,
    takeover_request AS tko,
    CASE WHEN isnan(max_confidence) THEN NULL ELSE max_confidence END AS conf,
    CASE WHEN isnan(ood_score) THEN NULL ELSE ood_score END AS ood,
    CASE WHEN isnan(trajectory_error) THEN NULL ELSE trajectory_error END AS traj,
    CASE WHEN isnan(uncertainty_entropy) THEN NULL ELSE uncertainty_entropy END AS ent,
    coalesce(planning IS NOT NULL AND shadow IS NOT NULL AND (
      coalesce(abs((CASE WHEN isnan(shadow.target_speed) THEN NULL ELSE shadow.target_speed END)
                  - (CASE WHEN isnan(planning.target_speed) THEN NULL ELSE planning.target_speed END)) > 15, false)
      OR shadow.plan IS DISTINCT FROM planning.obstacle_avoidance_plan), false) AS mismatch,
    planning.obstacle_avoidance_plan AS plan
  FROM f
),
w AS (
  SELECT *,
    first_value(spd) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) - spd AS drop,
    avg(spd) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, seq ROWS BETWEEN 299 PRECEDING AND CURRENT ROW) AS clip_speed,
    min(timestamp_ms) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, seq ROWS BETWEEN 299 PRECEDING AND CURRENT ROW) AS clip_start
  FROM c
),
r AS (SELECT vehicle_id, seq, concat_ws(', ', CASE WHEN conf < 0.4 THEN 'LOW_CONFIDENCE' END, CASE WHEN ood > 0.5 THEN 'OOD_DETECTED' END, CASE WHEN traj > 2.0 THEN 'TRAJECTORY_ERROR' END) AS codes FROM c)
SELECT * FROM r WHERE codes <> ''
