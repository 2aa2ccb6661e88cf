WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT id, arrival_time + INTERVAL 5 SECOND AS due_at, count(*) AS registrations FROM r GROUP BY ALL
