WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT id, to_timestamp(ts + 5) AS deadline, count(*) AS registrations FROM r WHERE ts IS NOT NULL GROUP BY ALL
