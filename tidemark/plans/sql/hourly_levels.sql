WITH r AS (SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
h AS (SELECT DISTINCT CAST(floor(ts / 3600) AS BIGINT) AS hour FROM r),
s AS (SELECT id, min(CAST(floor(ts / 3600) AS BIGINT)) AS first, max(CAST(floor(ts / 3600) AS BIGINT)) AS last FROM r GROUP BY id),
g AS (SELECT id, CAST(floor(ts / 3600) AS BIGINT) AS hour, count(*) AS n, arg_max(vc, (ts, arrival_time, seq)) AS vc FROM r GROUP BY ALL)
SELECT s.id, make_timestamp(h.hour * 3600000000) AS hour_start, coalesce(g.n, 0) AS n,
       last_value(g.vc IGNORE NULLS) OVER (PARTITION BY s.id ORDER BY h.hour) AS level
FROM s JOIN h ON h.hour BETWEEN s.first AND s.last LEFT JOIN g ON g.id = s.id AND g.hour = h.hour
