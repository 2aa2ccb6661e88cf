WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id, ts, vc FROM r WHERE id = 's1'
