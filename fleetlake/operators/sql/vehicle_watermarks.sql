-- Highest event time per vehicle.
SELECT vehicle_id, make_timestamp(max(timestamp_ms) * 1000) AS max_event_time FROM frames GROUP BY vehicle_id
