-- Frames more than 6 s behind the highest event time their vehicle sent earlier in arrival order.
WITH fd AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1),
p AS (SELECT *, max(timestamp_ms) OVER (PARTITION BY vehicle_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM fd)
SELECT vehicle_id, seq, timestamp_ms, arrival_ms, prior_max - timestamp_ms AS behind_ms FROM p WHERE prior_max - timestamp_ms > 6000
