WITH r AS (SELECT DISTINCT * FROM sensor_readings), m AS (SELECT *, max(ts) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM r WHERE ts IS NOT NULL)
SELECT seq, id, ts, max_seen, make_timestamp((max_seen * 1000 - 3000 - 1) * 1000) AS watermark, max_seen - ts AS behind FROM m
