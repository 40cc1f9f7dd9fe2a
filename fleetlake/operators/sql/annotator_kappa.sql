-- Cohen's kappa of scene labels per annotator pair over shared events.
WITH it AS (
  SELECT annotator_id, event_id, arg_max(scene_class, (created_at, annotation_id)) AS label
  FROM annotations WHERE scene_class IS NOT NULL GROUP BY ALL
),
sh AS (SELECT a.annotator_id AS annotator_a, b.annotator_id AS annotator_b, a.event_id, a.label AS la, b.label AS lb FROM it a JOIN it b ON a.event_id = b.event_id AND a.annotator_id < b.annotator_id),
ob AS (SELECT annotator_a, annotator_b, count(*) AS n_items, count(*) FILTER (WHERE la = lb) / count(*) AS observed FROM sh GROUP BY ALL),
ca AS (SELECT annotator_a, annotator_b, la AS label, count(*) AS c FROM sh GROUP BY ALL),
cb AS (SELECT annotator_a, annotator_b, lb AS label, count(*) AS c FROM sh GROUP BY ALL),
ex AS (SELECT ca.annotator_a, ca.annotator_b, sum(ca.c * cb.c) AS cross_n FROM ca JOIN cb USING (annotator_a, annotator_b, label) GROUP BY ALL)
SELECT ob.annotator_a, ob.annotator_b, n_items, observed, coalesce(cross_n, 0) / (n_items * n_items) AS expected,
  CASE WHEN coalesce(cross_n, 0) / (n_items * n_items) <> 1 THEN (observed - coalesce(cross_n, 0) / (n_items * n_items)) / (1 - coalesce(cross_n, 0) / (n_items * n_items)) END AS kappa
FROM ob LEFT JOIN ex USING (annotator_a, annotator_b)
