-- Shadow decision in effect at each distinct frame: its own, else the first later frame of the same
-- vehicle (in timestamp, seq order) that carries one, at most 5 s later.
WITH f AS (
  SELECT DISTINCT ON (seq) vehicle_id, seq, timestamp_ms, shadow FROM frames ORDER BY seq
),
o AS (
  SELECT *,
    last_value(CASE WHEN shadow IS NOT NULL THEN {'ts': timestamp_ms, 'seq': seq, 'shadow': shadow} END IGNORE NULLS) OVER (
      PARTITION BY vehicle_id ORDER BY timestamp_ms DESC NULLS LAST, seq DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nxt
  FROM f
),
c AS (
  SELECT vehicle_id, seq, timestamp_ms,
    CASE WHEN shadow IS NOT NULL THEN {'ts': timestamp_ms, 'seq': seq, 'shadow': shadow}
         WHEN vehicle_id IS NOT NULL AND nxt.ts - timestamp_ms <= 5000 THEN nxt END AS d
  FROM o
)
SELECT vehicle_id, seq, timestamp_ms, d.seq AS shadow_seq, CASE WHEN d.seq = seq THEN 0 ELSE d.ts - timestamp_ms END AS shadow_lag_ms,
  d.shadow.target_speed AS shadow_target_speed, d.shadow.plan AS shadow_plan,
  d.shadow.reason AS shadow_reason, d.shadow.confidence AS shadow_confidence
FROM c
