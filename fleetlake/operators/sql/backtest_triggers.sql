-- Firing frames, vehicles and seconds to upload of the trigger funnel with today's and with proposed thresholds.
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
    first_value(spd) OVER (PARTITION BY vehicle_id ORDER BY timestamp_ms, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) - spd AS drop
  FROM c
),
profiles(profile, steer_limit, ood_limit, ent_limit) AS (VALUES ('current', 500, 0.5, 0.8), ('proposed', 100, 0.7, 1.5)),
fired AS (
  SELECT profile, vehicle_id, seq, timestamp_ms,
    CASE WHEN lon < -4 AND spd > 10 OR lat > 3 AND spd > 10 OR drop > 10 AND brake > 20 OR abs(steer) > steer_limit OR brake > 80 OR tko THEN 'RULE_BASED'
         WHEN conf < 0.4 OR ood > ood_limit OR traj > 2.0 THEN 'MODEL_BASED'
         WHEN mismatch OR ent > ent_limit THEN 'UNCERTAINTY_BASED' END AS trigger_type
  FROM w CROSS JOIN profiles
),
counted AS (
  SELECT * FROM fired WHERE trigger_type IS NOT NULL
  UNION ALL
  SELECT profile, vehicle_id, seq, timestamp_ms, NULL FROM fired WHERE trigger_type IS NOT NULL
),
spans AS (
  SELECT *, least(30000, coalesce(timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY profile, trigger_type, vehicle_id ORDER BY timestamp_ms, seq), 30000)) AS ms
  FROM counted
)
SELECT profile, trigger_type, count(*) AS fired, count(DISTINCT vehicle_id) AS vehicles, sum(ms) / 1000.0 AS upload_seconds
FROM spans GROUP BY profile, trigger_type
