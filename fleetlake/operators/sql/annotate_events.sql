-- Route, acceptance and review status of each event against human boxes.
WITH ev AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
ml AS (SELECT event_id, count(*) AS label_count, avg(confidence) AS conf, list_sort(list_distinct(list(kind))) AS kinds
       FROM detections WHERE producer_type = 'model' AND kind IN ('box2d', 'box3d', 'segmentation') GROUP BY event_id),
pre AS (SELECT ev.event_id, coalesce(label_count, 0) AS label_count, coalesce(conf, 0.8) AS confidence, kinds FROM ev LEFT JOIN ml USING (event_id)),
rt AS (SELECT *, CASE WHEN confidence > 0.9 THEN 'auto_accept' WHEN confidence > 0.4 THEN 'manual_review' ELSE 'manual_full' END AS route FROM pre),
bx AS (
  SELECT label_id, event_id, producer_type, producer, class_id,
    least(bbox[1], bbox[3]) AS x1, least(bbox[2], bbox[4]) AS y1, greatest(bbox[1], bbox[3]) AS x2, greatest(bbox[2], bbox[4]) AS y2
  FROM detections WHERE kind = 'box2d' AND bbox IS NOT NULL AND len(bbox) = 4
),
m AS (SELECT * FROM bx WHERE producer_type = 'model'),
h AS (SELECT * FROM bx WHERE producer_type = 'human'),
hp AS (SELECT DISTINCT event_id, producer AS annotator FROM h),
side_m AS (
  SELECT p.event_id, p.annotator, a.label_id, coalesce(max(CASE WHEN ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) > 0 THEN greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1)) / ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) ELSE 0.0 END), 0.0) AS best
  FROM hp p JOIN m a ON a.event_id = p.event_id
  LEFT JOIN h b ON b.event_id = p.event_id AND b.producer = p.annotator AND b.class_id = a.class_id GROUP BY ALL
),
side_h AS (
  SELECT p.event_id, p.annotator, a.label_id, coalesce(max(CASE WHEN ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) > 0 THEN greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1)) / ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) ELSE 0.0 END), 0.0) AS best
  FROM hp p JOIN h a ON a.event_id = p.event_id AND a.producer = p.annotator
  LEFT JOIN m b ON b.event_id = p.event_id AND b.class_id = a.class_id GROUP BY ALL
),
per AS (SELECT event_id, annotator, avg(best) AS iou FROM (SELECT * FROM side_m UNION ALL SELECT * FROM side_h) GROUP BY ALL),
mi AS (SELECT event_id, avg(iou) AS mean_iou FROM per GROUP BY event_id)
SELECT event_id, confidence, route,
  CASE WHEN route = 'auto_accept' AND label_count > 0 THEN 'accepted'
       WHEN label_count = 0 THEN 'needs_revision'
       WHEN mean_iou IS NULL THEN 'pending'
       WHEN mean_iou < 0.5 THEN 'needs_revision' WHEN mean_iou < 0.7 THEN 'accepted_with_review' ELSE 'accepted' END AS status,
  CASE WHEN route = 'auto_accept' AND label_count > 0 THEN 'ann_auto_' || event_id END AS annotation_id
FROM rt LEFT JOIN mi USING (event_id)
