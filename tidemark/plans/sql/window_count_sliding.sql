WITH r AS (SELECT DISTINCT * FROM sensor_readings), k AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY arrival_time, seq) AS k,
                 CAST(sum(vc) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM r)
SELECT id, k, seq, least(10, k) AS n, vc_sum FROM k WHERE k % 2 = 0
