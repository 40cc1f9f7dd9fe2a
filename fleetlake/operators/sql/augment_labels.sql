-- Human 2D labels with the image flipped left to right.
SELECT label_id, 'mirror' AS method, event_id, event_id || '_aug_mirror' AS augmented_event_id, class_name,
  [image_width - bbox[3], bbox[2], image_width - bbox[1], bbox[4]] AS bbox
FROM detections
WHERE producer_type = 'human' AND kind = 'box2d' AND len(bbox) = 4 AND list_count(bbox) = 4
