WITH r AS (SELECT DISTINCT seq, id, vc > 10 AS high, arrival_time FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL),
p AS (SELECT *, lag(high, 1, false) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS before FROM r),
c AS (SELECT arrival_time, sum(CAST(high AS INTEGER) - CAST(before AS INTEGER)) AS change FROM p GROUP BY 1 HAVING change != 0)
SELECT arrival_time AS changed_at, CAST(sum(change) OVER (ORDER BY arrival_time) AS BIGINT) AS n_high FROM c
