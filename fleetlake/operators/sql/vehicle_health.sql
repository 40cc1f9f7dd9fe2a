-- Lifetime health per vehicle from its latest event versions.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
v AS (
  SELECT vehicle_id, count(*) AS event_count,
    count(*) FILTER (WHERE coalesce(contains(trigger_details.rule_hit, 'AEB') OR contains(trigger_details.rule_hit, 'EMERGENCY_BRAKE'), false)) AS aeb_events,
    count(*) FILTER (WHERE trigger_type IN ('RULE_BASED', 'rule_based')) AS rule_events,
    max(ingested_at) AS last_update
  FROM e GROUP BY vehicle_id
)
SELECT vehicle_id, event_count, aeb_events, rule_events,
  CAST(greatest(0, 100 - 5 * aeb_events - 2 * rule_events) AS INTEGER) AS score,
  CASE WHEN aeb_events = 0 THEN 'normal' WHEN aeb_events < 5 THEN 'warning' ELSE 'critical' END AS status,
  last_update
FROM v
