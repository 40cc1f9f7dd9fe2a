-- Ten events with the highest model uncertainty.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
d AS (SELECT event_id, coalesce(trigger_details.uncertainty_entropy, 0.0) AS difficulty FROM e ORDER BY difficulty DESC, event_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY difficulty DESC, event_id) AS INTEGER) AS rank, event_id, difficulty FROM d
