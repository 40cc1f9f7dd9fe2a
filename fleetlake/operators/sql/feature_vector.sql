-- Nine-value feature vector of each event.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)
SELECT event_id, [coalesce(location.latitude, 0.0), coalesce(location.longitude, 0.0), coalesce(location.altitude, 0.0), coalesce(location.heading, 0.0),
  coalesce(trigger_details.perception_max_confidence, 0.5), coalesce(trigger_details.uncertainty_entropy, 0.0),
  CASE WHEN trigger_type = 'RULE_BASED' THEN 1.0 ELSE 0.0 END, CASE WHEN trigger_type = 'MODEL_BASED' THEN 1.0 ELSE 0.0 END,
  CASE WHEN trigger_type = 'UNCERTAINTY_BASED' THEN 1.0 ELSE 0.0 END] AS features
FROM e
