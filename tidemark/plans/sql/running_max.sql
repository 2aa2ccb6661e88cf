WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts, max(vc) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max FROM r
