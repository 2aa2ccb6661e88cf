WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS vc_max FROM r GROUP BY ALL
