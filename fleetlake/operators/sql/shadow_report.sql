-- Shadow decisions against production, by software version and hardware platform.
WITH f AS (
  SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1
),
c AS (
  SELECT vehicle_id, shadow.plan IS DISTINCT FROM planning.obstacle_avoidance_plan AS other_plan,
    abs(CASE WHEN NOT isnan(shadow.target_speed) THEN shadow.target_speed END
        - CASE WHEN NOT isnan(planning.target_speed) THEN planning.target_speed END) AS gap
  FROM f WHERE planning IS NOT NULL AND shadow IS NOT NULL
),
v AS (SELECT DISTINCT ON (vehicle_id) vehicle_id, sw_version, hw_platform FROM fleet)
SELECT sw_version, hw_platform, count(DISTINCT c.vehicle_id) AS vehicles, count(*) AS compared,
  count(*) FILTER (other_plan OR coalesce(gap > 15, false)) AS mismatches,
  count(*) FILTER (other_plan OR coalesce(gap > 15, false)) / count(*) AS mismatch_rate, avg(gap) AS mean_speed_gap
FROM c LEFT JOIN v USING (vehicle_id) GROUP BY ALL
