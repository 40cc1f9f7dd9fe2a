-- Size, centroid and most central member of each trigger-type group of feature vectors.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
fv AS (
  SELECT event_id, trigger_type AS cluster, CASE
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
    [coalesce(location.latitude, 0.0), coalesce(location.longitude, 0.0), coalesce(location.altitude, 0.0), coalesce(location.heading, 0.0),
     coalesce(trigger_details.perception_max_confidence, 0.5), coalesce(trigger_details.uncertainty_entropy, 0.0),
     CASE WHEN trigger_type = 'RULE_BASED' THEN 1.0 ELSE 0.0 END, CASE WHEN trigger_type = 'MODEL_BASED' THEN 1.0 ELSE 0.0 END,
     CASE WHEN trigger_type = 'UNCERTAINTY_BASED' THEN 1.0 ELSE 0.0 END] AS f
  FROM e
),
ce AS (
  SELECT cluster, count(*) AS size, [avg(f[1]), avg(f[2]), avg(f[3]), avg(f[4]), avg(f[5]), avg(f[6]), avg(f[7]), avg(f[8]), avg(f[9])] AS centroid
  FROM fv GROUP BY cluster
),
rep AS (
  SELECT fv.cluster, fv.event_id, fv.scenario_type FROM fv JOIN ce USING (cluster)
  QUALIFY row_number() OVER (PARTITION BY fv.cluster ORDER BY list_sum(list_transform(range(1, 10), lambda i: (fv.f[i] - ce.centroid[i]) ^ 2)), fv.event_id) = 1
)
SELECT ce.cluster, size, centroid, rep.event_id AS representative, rep.scenario_type FROM ce JOIN rep USING (cluster)
