WITH r AS (SELECT DISTINCT * FROM sensor_readings), k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_time, seq) AS k FROM r)
SELECT id, CAST((k - 1) // 100 AS BIGINT) AS block, arg_min(seq, k) AS first_seq, arg_max(seq, k) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM k GROUP BY id, (k - 1) // 100 HAVING count(*) = 100
