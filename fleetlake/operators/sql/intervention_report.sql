-- Self-driven distance and human takeovers per software version.
WITH f AS (
  SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ms) = 1
),
s AS (
  SELECT vehicle_id,
    upper(regexp_replace(autopilot_status, '^\s+|\s+$', '', 'g')) = 'ENGAGED' AS self_driven,
    CASE WHEN isnan(vehicle_speed_kmh) THEN NULL ELSE vehicle_speed_kmh END AS speed,
    lead(timestamp_ms) OVER w - timestamp_ms AS until_next,
    coalesce(takeover_request, false) AND NOT coalesce(lag(takeover_request) OVER w AND timestamp_ms - lag(timestamp_ms) OVER w <= 1000, false) AS takeover
  FROM f WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp_ms, seq)
),
v AS (
  SELECT vehicle_id, coalesce(sum(speed * until_next / 3600000.0) FILTER (WHERE self_driven AND until_next <= 1000), 0) AS km, count(*) FILTER (WHERE takeover) AS takeovers
  FROM s GROUP BY vehicle_id
)
SELECT sw_version, count(*) AS vehicles, sum(km) AS self_driven_km, CAST(sum(takeovers) AS BIGINT) AS takeovers,
  CASE WHEN sum(takeovers) > 0 THEN sum(km) / sum(takeovers) END AS km_per_takeover
FROM v LEFT JOIN fleet USING (vehicle_id) GROUP BY sw_version
