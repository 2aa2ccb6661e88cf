WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, vc, CASE WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS side FROM r WHERE vc IS NOT NULL
