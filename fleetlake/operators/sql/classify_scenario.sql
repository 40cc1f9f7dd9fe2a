-- Scenario type of each event by the first matching tag or rule branch.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)
SELECT event_id, CASE
    WHEN coalesce(list_contains(scenario_tags, 'construction_zone'), false) THEN 'construction_zone'
    WHEN coalesce(list_contains(scenario_tags, 'bad_weather'), false) THEN 'bad_weather'
    WHEN coalesce(list_contains(scenario_tags, 'pedestrian'), false) OR coalesce(trigger_details.rule_hit = 'PEDESTRIAN', false) THEN 'pedestrian_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'cyclist'), false) OR coalesce(trigger_details.rule_hit = 'CYCLIST', false) THEN 'cyclist_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'animal'), false) THEN 'animal_crossing'
    WHEN coalesce(list_contains(scenario_tags, 'lane_change'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'change_lane'), false) THEN 'lane_change'
    WHEN coalesce(contains(trigger_details.rule_hit, 'emergency_brake'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'aeb'), false) THEN 'emergency_brake'
    WHEN coalesce(list_contains(scenario_tags, 'highway'), false) THEN 'highway'
    WHEN coalesce(list_contains(scenario_tags, 'urban'), false) OR coalesce(list_contains(scenario_tags, 'intersection'), false) THEN 'urban_road'
    ELSE 'unknown' END AS scenario_type FROM e
