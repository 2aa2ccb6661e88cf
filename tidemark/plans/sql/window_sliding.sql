WITH r AS (SELECT DISTINCT * FROM sensor_readings), x AS (SELECT *, floor(ts / 5) * 5 - k * 5 AS ws FROM r, (VALUES (0), (1)) t(k) WHERE ts IS NOT NULL)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM x GROUP BY ALL
