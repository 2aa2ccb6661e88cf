WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id, coalesce(histogram(vc) FILTER (WHERE vc IS NOT NULL) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), MAP {}) AS histogram FROM r
