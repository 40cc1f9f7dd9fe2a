-- Five traditional copies and one generative copy of every annotated event.
WITH att AS (
  SELECT a.event_id FROM annotations a WHERE a.event_id IN (SELECT event_id FROM trigger_events) GROUP BY a.event_id
),
v AS (SELECT * FROM (VALUES ('rotate', ['rotate']), ('scale', ['scale']), ('brightness', ['brightness']), ('noise', ['noise']), ('weather', ['weather']),
  ('nerf', ['changed_viewpoint', 'night', 'rain'])) AS t(variant, conditions))
SELECT att.event_id AS original_event_id, v.variant, v.conditions FROM att, v
