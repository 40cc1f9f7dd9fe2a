-- Mean best same-class box overlap between each model and each human annotator per event.
WITH bx AS (
  SELECT label_id, event_id, producer_type, producer, class_id,
    least(bbox[1], bbox[3]) AS x1, least(bbox[2], bbox[4]) AS y1, greatest(bbox[1], bbox[3]) AS x2, greatest(bbox[2], bbox[4]) AS y2
  FROM detections WHERE kind = 'box2d' AND bbox IS NOT NULL AND len(bbox) = 4
),
m AS (SELECT * FROM bx WHERE producer_type = 'model'),
h AS (SELECT * FROM bx WHERE producer_type = 'human'),
pairs AS (SELECT DISTINCT m.event_id, m.producer AS model, h.producer AS annotator FROM m JOIN h USING (event_id)),
side_m AS (
  SELECT p.event_id, p.model, p.annotator, a.label_id, coalesce(max(CASE WHEN ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) > 0 THEN greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1)) / ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) ELSE 0.0 END), 0.0) AS best
  FROM pairs p JOIN m a ON a.event_id = p.event_id AND a.producer = p.model
  LEFT JOIN h b ON b.event_id = p.event_id AND b.producer = p.annotator AND b.class_id = a.class_id
  GROUP BY ALL
),
side_h AS (
  SELECT p.event_id, p.model, p.annotator, a.label_id, coalesce(max(CASE WHEN ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) > 0 THEN greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1)) / ((a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1)) * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1))) ELSE 0.0 END), 0.0) AS best
  FROM pairs p JOIN h a ON a.event_id = p.event_id AND a.producer = p.annotator
  LEFT JOIN m b ON b.event_id = p.event_id AND b.producer = p.model AND b.class_id = a.class_id
  GROUP BY ALL
),
li AS (SELECT event_id, model, annotator, avg(best) AS iou FROM (SELECT * FROM side_m UNION ALL SELECT * FROM side_h) GROUP BY ALL)
SELECT * FROM li
