WITH r AS (SELECT DISTINCT * FROM sensor_readings), x AS (SELECT *, floor(epoch_us(arrival_time) / 2000000) * 2000000 - k * 2000000 AS wu FROM r, (VALUES (0), (1), (2), (3), (4)) t(k))
SELECT id, make_timestamp(CAST(wu AS BIGINT)) AS window_start, make_timestamp(CAST(wu AS BIGINT) + 10000000) AS window_end, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM x GROUP BY ALL
