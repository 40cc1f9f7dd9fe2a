-- Events without human labels of the scenario types in which the candidate model passes too few cases.
WITH runs AS (
  SELECT * FROM outcomes WHERE model_name = 'det-l-v5-rc1' QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY run_at DESC) = 1
),
rates AS (
  SELECT regexp_extract(scenario_id, '^scn_(.+)_[^_]*$', 1) AS scenario_type, count(*) FILTER (WHERE passed) / count(*) AS pass_rate FROM runs GROUP BY 1
),
e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
typed AS (SELECT event_id, trigger_details.uncertainty_entropy AS entropy, CASE
    WHEN coalesce(list_contains(scenario_tags, 'construction_zone'), false) THEN 'construction_zone'
    WHEN coalesce(list_contains(scenario_tags, 'bad_weather'), false) THEN 'bad_weather'
    WHEN coalesce(list_contains(scenario_tags, 'pedestrian'), false) OR coalesce(trigger_details.rule_hit = 'PEDESTRIAN', false) THEN 'pedestrian_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'cyclist'), false) OR coalesce(trigger_details.rule_hit = 'CYCLIST', false) THEN 'cyclist_interaction'
    WHEN coalesce(list_contains(scenario_tags, 'animal'), false) THEN 'animal_crossing'
    WHEN coalesce(list_contains(scenario_tags, 'lane_change'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'change_lane'), false) THEN 'lane_change'
    WHEN coalesce(contains(trigger_details.rule_hit, 'emergency_brake'), false) OR coalesce(contains(lower(trigger_details.rule_hit), 'aeb'), false) THEN 'emergency_brake'
    WHEN coalesce(list_contains(scenario_tags, 'highway'), false) THEN 'highway'
    WHEN coalesce(list_contains(scenario_tags, 'urban'), false) OR coalesce(list_contains(scenario_tags, 'intersection'), false) THEN 'urban_road'
    ELSE 'unknown' END AS scenario_type FROM e),
picked AS (
  SELECT event_id, scenario_type, pass_rate, CASE WHEN entropy IS NULL OR isnan(entropy) THEN 0 ELSE entropy END AS difficulty
  FROM typed JOIN rates USING (scenario_type)
  WHERE pass_rate < 0.98 AND scenario_type <> 'unknown' AND event_id NOT IN (SELECT event_id FROM detections WHERE producer_type = 'human' AND event_id IS NOT NULL)
)
SELECT *, row_number() OVER (PARTITION BY scenario_type ORDER BY difficulty DESC, event_id) AS priority FROM picked
