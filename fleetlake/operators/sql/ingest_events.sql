-- Per landed event (latest version): which of the four stores took it, and whether the upload is complete.
WITH e AS (
  SELECT * FROM trigger_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
),
c AS (
  SELECT event_id, vehicle_id, ingested_at,
    coalesce(length(trim(event_id)) > 0, false) AS published,
    len(list_filter(coalesce(file_manifest, []), lambda m:
      NOT (coalesce(length(trim(CASE WHEN strpos(regexp_replace(m.s3_path, '^s3://', ''), '/') > 0
                                     THEN split_part(regexp_replace(m.s3_path, '^s3://', ''), '/', 1)
                                     ELSE regexp_replace(m.s3_path, '^s3://', '') END)) > 0, false)
           AND coalesce(length(trim(CASE WHEN strpos(regexp_replace(m.s3_path, '^s3://', ''), '/') > 0
                                         THEN substr(regexp_replace(m.s3_path, '^s3://', ''), strpos(regexp_replace(m.s3_path, '^s3://', ''), '/') + 1)
                                         ELSE '' END)) > 0, false)))) = 0 AS blobs_stored,
    (CASE WHEN regexp_matches(trigger_time_utc, '^\d{4}-\d{2}-\d{2}T') THEN try_cast(trigger_time_utc AS TIMESTAMPTZ)
          WHEN regexp_matches(trigger_time_utc, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$') THEN try_cast(trigger_time_utc || '+00:00' AS TIMESTAMPTZ)
     END) IS NOT NULL AS signals_stored,
    coalesce(length(trim(vehicle_id)) > 0, false) AS indexed
  FROM e
)
SELECT *, CASE WHEN published AND blobs_stored AND signals_stored AND indexed THEN 'complete' ELSE 'partial' END AS upload_status
FROM c
