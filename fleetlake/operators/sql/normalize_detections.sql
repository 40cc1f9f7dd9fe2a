-- Confident model boxes with driving class names.
SELECT label_id, event_id, producer, class_id,
  CASE class_id WHEN 0 THEN 'pedestrian' WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle' WHEN 5 THEN 'bus' WHEN 7 THEN 'truck'
       ELSE CASE WHEN class_id >= 80 THEN 'unknown' ELSE class_name END END AS ad_class, confidence, bbox
FROM detections WHERE producer_type = 'model' AND kind = 'box2d' AND confidence > 0.25
