-- Routing topic of each event by its trigger type (current names mapped to the older ones).
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
m AS (SELECT event_id, CASE trigger_type WHEN 'RULE_BASED' THEN 'rule_based' WHEN 'MODEL_BASED' THEN 'model_based' WHEN 'UNCERTAINTY_BASED' THEN 'shadow_mode' ELSE trigger_type END AS t FROM e)
SELECT event_id, CASE WHEN contains(t, 'rule_based') THEN 'topic_high_priority' WHEN contains(t, 'shadow_mode') THEN 'topic_medium_priority' ELSE 'topic_low_priority' END AS priority_topic FROM m
