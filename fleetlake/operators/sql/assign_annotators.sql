-- Round robin of pending tasks over the sorted human annotator pool by ten-second slots.
WITH pool AS (SELECT list(annotator_id ORDER BY annotator_id) AS p FROM (SELECT DISTINCT annotator_id FROM annotations WHERE starts_with(annotator_id, 'ANN_')))
SELECT annotation_id, event_id, p[CAST((floor(epoch(created_at) / 10) % len(p)) AS BIGINT) + 1] AS assigned_to
FROM annotations, pool WHERE review_status = 'pending'
