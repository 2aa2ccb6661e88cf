WITH r AS (SELECT DISTINCT seq, id, ts, arrival_time FROM sensor_readings WHERE ts IS NOT NULL),
m AS (SELECT id, ts // 10 AS w, max(ts) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r),
d AS (SELECT id, w, greatest(coalesce(seen - (w * 10 + 10) + 1, 0), 0) AS delay FROM m),
w AS (SELECT max(delay) AS delay FROM d GROUP BY id, w)
SELECT delay, (SELECT count(*) FROM d x WHERE x.delay <= k.delay) AS n_on_time,
       (SELECT count(*) FROM w x WHERE x.delay <= k.delay) AS n_complete
FROM (SELECT DISTINCT delay FROM d) k
