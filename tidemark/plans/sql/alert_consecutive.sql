WITH r AS (SELECT DISTINCT * FROM sensor_readings), p AS (SELECT seq, id, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS prev_vc FROM r)
SELECT seq, id, vc, prev_vc, coalesce(vc > 10 AND prev_vc > 10, false) AS alert FROM p
