WITH r AS (SELECT DISTINCT * FROM sensor_readings), a AS (SELECT *, floor(epoch_us(arrival_time) / 10000000) * 10000000 AS wu FROM r)
SELECT id, make_timestamp(CAST(wu AS BIGINT)) AS window_start, make_timestamp(CAST(wu AS BIGINT) + 10000000) AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum FROM a GROUP BY ALL
