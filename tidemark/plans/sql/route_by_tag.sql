WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS tag FROM r
