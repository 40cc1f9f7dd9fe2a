-- Average and final displacement error of each predicting source against the true tracks.
WITH t AS (SELECT DISTINCT * FROM trajectories),
p AS (SELECT a.source, a.track_id, a.step, sqrt(power(a.x - b.x, 2) + power(a.y - b.y, 2)) AS d FROM t a JOIN t b ON b.source = 'truth' AND a.source <> 'truth' AND a.track_id = b.track_id AND a.step = b.step),
tk AS (SELECT source, track_id, sum(d) AS s, count(*) AS n, arg_max(d, step) AS final FROM p GROUP BY ALL)
SELECT source AS model, count(*) AS tracks, sum(s) / sum(n) AS ade, avg(final) AS fde FROM tk GROUP BY source
