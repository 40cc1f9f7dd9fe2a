-- Totals, status mix, mean confidence and automatic acceptances of annotation work.
SELECT count(*) AS total,
  (SELECT map_from_entries(list(struct_pack(k := review_status, v := n))) FROM (SELECT review_status, count(*) AS n FROM annotations WHERE review_status IS NOT NULL GROUP BY ALL)) AS status_histogram,
  avg(confidence) AS mean_confidence,
  count(*) FILTER (WHERE starts_with(annotator_id, 'model:') AND review_status = 'accepted') AS auto_accepted,
  list_sort(list_distinct(list(annotator_id) FILTER (WHERE starts_with(annotator_id, 'model:')))) AS models_used
FROM annotations
