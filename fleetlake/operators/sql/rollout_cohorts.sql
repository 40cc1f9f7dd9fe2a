-- Staged rollout phase of every fleet vehicle and its status for the first phase.
WITH r AS (SELECT vehicle_id, row_number() OVER (ORDER BY vehicle_id) AS r, count(*) OVER () AS n FROM fleet),
p AS (SELECT vehicle_id, (SELECT min(k) FROM (SELECT unnest(range(1, 12)) AS k, unnest([5, 15, 25, 35, 45, 55, 65, 75, 85, 95, 100]) AS pct) WHERE r <= floor(n * pct / 100)) AS phase FROM r)
SELECT vehicle_id, CAST(phase AS INTEGER) AS phase, CAST([5, 15, 25, 35, 45, 55, 65, 75, 85, 95, 100][phase] AS INTEGER) AS cumulative_pct,
  CASE WHEN phase < 1 THEN 'completed' WHEN phase = 1 THEN 'in_progress' ELSE 'pending' END AS status FROM p
