-- Latest version of each event, with the number of rows it had.
SELECT event_id, vehicle_id, trigger_type, ingested_at, scenario_tags, count(*) OVER (PARTITION BY event_id) AS versions
FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
