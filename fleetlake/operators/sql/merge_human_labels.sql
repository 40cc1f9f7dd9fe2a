-- Per event and annotation type: the latest human row if any, else the latest model row.
SELECT event_id, annotation_type, annotation_id, NOT starts_with(annotator_id, 'model:') AS human_verified, confidence, review_status
FROM annotations
QUALIFY row_number() OVER (PARTITION BY event_id, annotation_type ORDER BY NOT starts_with(annotator_id, 'model:') DESC, created_at DESC, annotation_id DESC) = 1
