-- Events in bad weather with a construction zone among their tags, human labels or confident detections.
WITH e AS (
  SELECT event_id, vehicle_id, trigger_type, [lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) FOR t IN scenario_tags] AS tags
  FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
named AS (
  SELECT event_id, class_name AS name FROM detections WHERE producer_type = 'human'
  UNION ALL
  SELECT event_id, class_name FROM detections
  WHERE producer_type = 'model' AND kind = 'box2d' AND confidence > 0.25 AND class_id < 80 AND class_id NOT IN (0, 2, 3, 5, 7)
)
SELECT event_id, vehicle_id, trigger_type FROM e
WHERE list_contains(tags, 'bad_weather')
  AND (list_contains(tags, 'construction_zone')
       OR event_id IN (SELECT event_id FROM named WHERE lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 'construction_zone' AND event_id IS NOT NULL))
