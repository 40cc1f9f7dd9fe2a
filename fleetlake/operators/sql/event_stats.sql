-- Per vehicle: counts by confidence and braking, trigger-type and tag histograms.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
c AS (
  SELECT vehicle_id, count(*) AS event_count,
    count(*) FILTER (WHERE coalesce(trigger_details.perception_max_confidence, 0.5) > 0.7) AS high_conf_count,
    count(*) FILTER (WHERE coalesce(trigger_details.perception_max_confidence, 0.5) < 0.4) AS low_conf_count,
    count(*) FILTER (WHERE coalesce(contains(trigger_details.rule_hit, 'AEB') OR contains(trigger_details.rule_hit, 'EMERGENCY_BRAKE'), false)) AS aeb_count
  FROM e GROUP BY vehicle_id
),
ty AS (SELECT vehicle_id, map_from_entries(list(struct_pack(k := trigger_type, v := n))) AS type_histogram
       FROM (SELECT vehicle_id, trigger_type, count(*) AS n FROM e GROUP BY ALL) GROUP BY vehicle_id),
tg AS (SELECT vehicle_id, map_from_entries(list(struct_pack(k := tag, v := n))) AS tag_histogram
       FROM (SELECT vehicle_id, tag, count(*) AS n FROM (SELECT vehicle_id, unnest(scenario_tags) AS tag FROM e) WHERE tag IS NOT NULL GROUP BY ALL) GROUP BY vehicle_id)
SELECT c.vehicle_id, event_count, high_conf_count, low_conf_count, aeb_count,
  coalesce(type_histogram, MAP {}) AS type_histogram, coalesce(tag_histogram, MAP {}) AS tag_histogram
FROM c LEFT JOIN ty USING (vehicle_id) LEFT JOIN tg USING (vehicle_id)
