WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT to_timestamp(floor(ts / 10) * 10) AS window_start, to_timestamp(floor(ts / 10) * 10 + 10) AS window_end, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r WHERE ts IS NOT NULL GROUP BY ALL
