-- Speed range, acceleration and confidence of each event, 0 when missing.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)
SELECT event_id, coalesce(trigger_details.speed_range, 0.0) AS speed_range, coalesce(trigger_details.acceleration, 0.0) AS acceleration, coalesce(trigger_details.perception_max_confidence, 0.0) AS confidence FROM e
