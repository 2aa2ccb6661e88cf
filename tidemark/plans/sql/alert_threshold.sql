WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, id, vc, coalesce(vc > 10, false) AS alert FROM r
