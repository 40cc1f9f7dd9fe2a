-- Middle GPS reading recorded during each firing frame's clip.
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
codes AS (
  SELECT *, CASE WHEN lon < -4 AND spd > 10 THEN 'EMERGENCY_BRAKE'
         WHEN lat > 3 AND spd > 10 THEN 'SHARP_TURN'
         WHEN drop > 10 AND brake > 20 THEN 'RAPID_DECEL_1'
         WHEN drop > 30 AND brake > 40 THEN 'RAPID_DECEL_2'
         WHEN abs(steer) > 500 THEN 'STEERING_SPIKE'
         WHEN brake > 80 THEN 'AEB_PRECURSORY'
         WHEN tko THEN 'HUMAN_TAKEOVER' END AS rc, concat_ws(', ', CASE WHEN conf < 0.4 THEN 'LOW_CONFIDENCE' END, CASE WHEN ood > 0.5 THEN 'OOD_DETECTED' END, CASE WHEN traj > 2.0 THEN 'TRAJECTORY_ERROR' END) AS mc, concat_ws(', ', CASE WHEN mismatch THEN 'SHADOW_MISMATCH' END, CASE WHEN ent > 0.8 THEN 'HIGH_UNCERTAINTY' END) AS uc FROM w
),
fired AS (
  SELECT *,
    CASE WHEN rc IS NOT NULL THEN 'RULE_BASED' WHEN mc <> '' THEN 'MODEL_BASED' WHEN uc <> '' THEN 'UNCERTAINTY_BASED' END AS trigger_type,
    CASE WHEN rc IS NOT NULL THEN rc WHEN mc <> '' THEN mc WHEN uc <> '' THEN uc END AS rule_hit
  FROM codes WHERE rc IS NOT NULL OR mc <> '' OR uc <> ''
),
g AS (SELECT sample_id, vehicle_id, timestamp_ms AS ts, gps_rtk FROM sensor_samples WHERE sensor = 'gps_rtk' AND gps_rtk IS NOT NULL),
r AS (
  SELECT fi.vehicle_id, fi.seq, g.gps_rtk, row_number() OVER (PARTITION BY fi.vehicle_id, fi.seq ORDER BY g.ts, g.sample_id) - 1 AS i,
    count(*) OVER (PARTITION BY fi.vehicle_id, fi.seq) AS n
  FROM fired fi JOIN g ON g.vehicle_id = fi.vehicle_id AND g.ts BETWEEN fi.clip_start AND fi.timestamp_ms
),
mid AS (SELECT * FROM r WHERE i = n // 2)
SELECT fi.vehicle_id, fi.seq,
  CASE WHEN mid.seq IS NULL THEN 0.0 ELSE mid.gps_rtk.lat END AS latitude,
  CASE WHEN mid.seq IS NULL THEN 0.0 ELSE mid.gps_rtk.lon END AS longitude,
  CASE WHEN mid.seq IS NULL THEN 0.0 ELSE mid.gps_rtk.heading END AS heading,
  CASE WHEN mid.seq IS NULL THEN 'UNKNOWN' END AS road_name
FROM fired fi LEFT JOIN mid USING (vehicle_id, seq)
