WITH r AS (SELECT DISTINCT * FROM sensor_readings), p AS (SELECT seq, id, ts, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS prev_vc FROM r)
SELECT seq, encode(id) AS key,
       encode(id || ' ' || coalesce(CAST(ts AS VARCHAR), 'null') || ' ' || coalesce(CAST(vc AS VARCHAR), 'null')) AS value
FROM p WHERE vc > 10 AND prev_vc > 10 AND id IS NOT NULL
