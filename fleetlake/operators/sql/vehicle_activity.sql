-- Distinct frames per vehicle and the most recently arrived one.
WITH fd AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1)
SELECT vehicle_id, count(*) AS frame_count, max(arrival_ms) AS last_arrival_ms,
  arg_max(seq, (arrival_ms, seq)) AS last_seq, arg_max(timestamp_ms, (arrival_ms, seq)) AS last_timestamp_ms
FROM fd GROUP BY vehicle_id
