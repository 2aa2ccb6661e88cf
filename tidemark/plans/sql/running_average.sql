WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / nullif(count(vc) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS avg FROM r
