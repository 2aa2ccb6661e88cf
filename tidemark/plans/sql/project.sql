WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id FROM r
