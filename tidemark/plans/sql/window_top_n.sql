WITH r AS (SELECT DISTINCT * FROM sensor_readings), m AS (SELECT *, max(ts) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM r WHERE ts IS NOT NULL AND vc IS NOT NULL),
x AS (SELECT vc, max_seen * 1000 - 3000 - 1 AS w, floor(ts / 5) * 5 - k * 5 AS ws FROM m, (VALUES (0), (1)) t(k)),
y AS (SELECT ws, vc, count(*) AS n FROM x WHERE w IS NULL OR w < (ws + 10) * 1000 - 1 GROUP BY ALL),
z AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, vc) AS rank FROM y)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, CAST(rank AS INTEGER) AS rank, vc, n FROM z WHERE rank <= 3
