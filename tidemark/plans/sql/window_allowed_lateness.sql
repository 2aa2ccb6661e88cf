WITH r AS (SELECT DISTINCT * FROM sensor_readings), m AS (SELECT *, max(ts) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM r WHERE ts IS NOT NULL), c AS (SELECT *, floor(ts / 10) * 10 AS ws, (floor(ts / 10) * 10 + 10) * 1000 - 1 AS e, max_seen * 1000 - 3000 - 1 AS w FROM m), k AS (SELECT *, CASE WHEN w IS NULL OR w < e THEN 0 WHEN w < e + 3000 THEN 1 ELSE 2 END AS cls FROM c),
b AS (SELECT id, ws, count(*) FILTER (WHERE cls = 0) AS n_on, sum(vc) FILTER (WHERE cls = 0) AS s_on FROM k WHERE cls < 2 GROUP BY ALL),
l AS (SELECT id, ws, row_number() OVER (PARTITION BY id, ws ORDER BY arrival_time, seq) AS i,
             sum(vc) OVER (PARTITION BY id, ws ORDER BY arrival_time, seq ROWS UNBOUNDED PRECEDING) AS ls FROM k WHERE cls = 1)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, 0 AS firing, n_on AS n, CAST(s_on AS BIGINT) AS vc_sum
FROM b WHERE n_on > 0
UNION ALL
SELECT l.id, to_timestamp(l.ws), to_timestamp(l.ws + 10), CAST(l.i - CASE WHEN b.n_on > 0 THEN 0 ELSE 1 END AS INTEGER),
       b.n_on + l.i, CAST(coalesce(b.s_on + l.ls, b.s_on, l.ls) AS BIGINT)
FROM l JOIN b ON l.id IS NOT DISTINCT FROM b.id AND l.ws = b.ws
