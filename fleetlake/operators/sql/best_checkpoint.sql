-- Highest-mAP epoch among the last five periodic checkpoints per model.
WITH pe AS (SELECT model_name, epoch, arg_max(mAP, step) AS map FROM training_log GROUP BY ALL),
iv AS (SELECT *, greatest(1, floor(count(*) OVER (PARTITION BY model_name) / 5)) AS interval FROM pe),
ck AS (SELECT * FROM iv WHERE epoch % interval = 0 QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY epoch DESC) <= 5)
SELECT model_name, CAST(arg_max(epoch, (map, -epoch)) FILTER (WHERE map IS NOT NULL) AS INTEGER) AS best_epoch, max(map) AS best_map, list_sort(list(epoch)) AS checkpoint_epochs
FROM ck GROUP BY model_name
