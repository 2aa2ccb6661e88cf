WITH r AS (SELECT DISTINCT * FROM sensor_readings), m AS (SELECT *, max(ts) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM r WHERE ts IS NOT NULL), c AS (SELECT *, floor(ts / 10) * 10 AS ws, (floor(ts / 10) * 10 + 10) * 1000 - 1 AS e, max_seen * 1000 - 3000 - 1 AS w FROM m)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n
FROM c WHERE w IS NULL OR w < e GROUP BY ALL
