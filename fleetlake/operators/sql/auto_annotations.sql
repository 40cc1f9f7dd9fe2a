-- Accepted annotation records of confidently pre-annotated events.
WITH ev AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
ml AS (SELECT event_id, count(*) AS label_count, avg(confidence) AS conf, list_sort(list_distinct(list(kind))) AS kinds
       FROM detections WHERE producer_type = 'model' AND kind IN ('box2d', 'box3d', 'segmentation') GROUP BY event_id),
pre AS (SELECT ev.event_id, coalesce(label_count, 0) AS label_count, coalesce(conf, 0.8) AS confidence, kinds FROM ev LEFT JOIN ml USING (event_id)),
rt AS (SELECT *, CASE WHEN confidence > 0.9 THEN 'auto_accept' WHEN confidence > 0.4 THEN 'manual_review' ELSE 'manual_full' END AS route FROM pre)
SELECT 'ann_auto_' || event_id AS annotation_id, event_id, array_to_string(kinds, ',') AS annotation_type, confidence, 'accepted' AS review_status FROM rt WHERE route = 'auto_accept' AND label_count > 0
