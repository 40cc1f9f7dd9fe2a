-- Each annotated event's latest annotation.
SELECT a.event_id, annotation_id, annotator_id, annotation_type, review_status FROM annotations a
WHERE a.event_id IN (SELECT event_id FROM trigger_events)
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY created_at DESC, annotation_id DESC) = 1
