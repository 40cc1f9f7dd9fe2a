-- Scenarios of types with fewer than five scenarios.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
rm AS (
  SELECT 'scn_rule_' || event_id AS scenario_id, event_id, CASE
    WHEN coalesce(list_contains(scenario_tags, 'construction_zone'), false) THEN 'construction_zone'
    WHEN coalesce(list_contains(scenario_tags, 'bad_weather'), false) THEN 'bad_weather'
    WHEN coalesce(list_contains(scenario_tags, 'pedestrian'), false) OR coalesce(trigger_details.rule_hit = 'PEDESTRIAN', false) THEN 'pedestrian_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'cyclist'), false) OR coalesce(trigger_details.rule_hit = 'CYCLIST', false) THEN 'cyclist_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'animal'), false) THEN 'animal_crossing'
    WHEN coalesce(list_contains(scenario_tags, 'lane_change'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'change_lane'), false) THEN 'lane_change'
    WHEN coalesce(contains(trigger_details.rule_hit, 'emergency_brake'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'aeb'), false) THEN 'emergency_brake'
    WHEN coalesce(list_contains(scenario_tags, 'highway'), false) THEN 'highway'
    WHEN coalesce(list_contains(scenario_tags, 'urban'), false) OR coalesce(list_contains(scenario_tags, 'intersection'), false) THEN 'urban_road'
    ELSE 'unknown' END AS scenario_type, 0.8 AS confidence, scenario_tags AS tags
  FROM e WHERE coalesce(len(list_filter(scenario_tags, lambda t: t IN ('construction_zone', 'low_visibility', 'human_takeover', 'obstacle_avoidance', 'aeb_trigger'))) > 0, false)
),
hm AS (
  SELECT 'scn_hard_' || event_id AS scenario_id, event_id, CASE
    WHEN coalesce(list_contains(scenario_tags, 'construction_zone'), false) THEN 'construction_zone'
    WHEN coalesce(list_contains(scenario_tags, 'bad_weather'), false) THEN 'bad_weather'
    WHEN coalesce(list_contains(scenario_tags, 'pedestrian'), false) OR coalesce(trigger_details.rule_hit = 'PEDESTRIAN', false) THEN 'pedestrian_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'cyclist'), false) OR coalesce(trigger_details.rule_hit = 'CYCLIST', false) THEN 'cyclist_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'animal'), false) THEN 'animal_crossing'
    WHEN coalesce(list_contains(scenario_tags, 'lane_change'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'change_lane'), false) THEN 'lane_change'
    WHEN coalesce(contains(trigger_details.rule_hit, 'emergency_brake'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'aeb'), false) THEN 'emergency_brake'
    WHEN coalesce(list_contains(scenario_tags, 'highway'), false) THEN 'highway'
    WHEN coalesce(list_contains(scenario_tags, 'urban'), false) OR coalesce(list_contains(scenario_tags, 'intersection'), false) THEN 'urban_road'
    ELSE 'unknown' END AS scenario_type,
    coalesce(trigger_details.perception_max_confidence, 1.0) AS confidence,
    CASE WHEN coalesce(trigger_details.perception_max_confidence, 1.0) < 0.4 THEN ['hard_case', 'low_confidence'] ELSE ['hard_case', 'high_uncertainty'] END AS tags
  FROM e WHERE coalesce(trigger_details.perception_max_confidence, 1.0) < 0.4 OR coalesce(trigger_details.uncertainty_entropy, 0.0) > 0.8
),
al AS (SELECT * FROM rm UNION ALL SELECT * FROM hm),
c AS (SELECT scenario_type, count(*) AS type_count FROM al GROUP BY scenario_type)
SELECT scenario_id, scenario_type, type_count FROM al JOIN c USING (scenario_type) WHERE type_count < 5
